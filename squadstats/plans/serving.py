"""Lookups in the serving view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(merged: DataFrame, club: str | None, year: int | None) -> DataFrame:
    """The merged totals of one club in one year (exact text match), or no row."""
    return merged.filter((F.col("club") == F.lit(club)) & (F.col("year") == F.lit(year)))


def history(merged: DataFrame, club: str | None) -> DataFrame:
    """All yearly merged totals of one club, ascending year.  The club is compared as
    a whole value, so ``c II`` or ``c!x`` never match ``c``.
    """
    return merged.filter(F.col("club") == F.lit(club)).orderBy("year")
