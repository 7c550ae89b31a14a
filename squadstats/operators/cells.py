"""The keyed-store layout of serving rows: long (key, column, value) cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..measures import SERVING_COLUMNS

CELL_FAMILY = "stats:"
_VALUE_COLUMNS = tuple(c for c in SERVING_COLUMNS if c != "team_year")
_TEXT_COLUMNS = ("game_version",)
_INT_COLUMNS = ("year",)


def to_cells(serving: DataFrame, family: str = CELL_FAMILY) -> DataFrame:
    """One cell per serving row and non-null column, keyed by ``team_year``."""
    as_text = serving.select("team_year", *[F.col(c).cast("string").alias(c) for c in _VALUE_COLUMNS])
    return (
        as_text.unpivot("team_year", list(_VALUE_COLUMNS), "column", "value")
        .filter(F.col("value").isNotNull())
        .select(
            F.col("team_year").alias("key"),
            F.concat(F.lit(family), F.col("column")).alias("column"),
            "value",
        )
    )


def from_cells(cells: DataFrame, family: str = CELL_FAMILY) -> DataFrame:
    """Fold cells back into one typed serving row per key; unknown columns are ignored.

    The pivot lists its columns up front, so Spark needs no extra pass to find them.
    """
    names = [family + c for c in _VALUE_COLUMNS]
    wide = cells.groupBy("key").pivot("column", names).agg(F.max("value"))

    def typed(c: str):
        cell = F.col(f"`{family}{c}`")
        if c in _TEXT_COLUMNS:
            return cell.alias(c)
        return cell.try_cast("int" if c in _INT_COLUMNS else "bigint").alias(c)

    return wide.select(F.col("key").alias("team_year"), *[typed(c) for c in _VALUE_COLUMNS])
