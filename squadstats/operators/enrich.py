"""Attaching each player's national ranking for the year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .partitioning import bounded_broadcast

ENRICHED_COLUMNS = (
    "country_year", "name", "age", "nationality", "club", "value", "wage", "overall",
    "potential", "pac", "sho", "pas", "dri", "def", "phy", "game_version",
    "rank", "confederation", "year",
)


def enrich_players(players: DataFrame, best: DataFrame) -> DataFrame:
    """Inner match of clean players with best ranks on the exact ``country_year`` text.

    The ranking side has one row per country and year, so it is broadcast after a
    size check; a popular nationality then costs nothing extra.  The year comes
    from the ranking side; ``row_index`` and ``id`` are not kept.
    """
    ranks = best.select("country_year", "rank", "confederation", "year")
    return (
        players.drop("year", "row_index", "id")
        .join(bounded_broadcast(ranks), "country_year", "inner")
        .select(*ENRICHED_COLUMNS)
    )


def unmatched_nationalities(players: DataFrame, best: DataFrame) -> DataFrame:
    """Nationality-years of clean players with no ranking, and how many rows each."""
    keys = best.select("country_year")
    return (
        players.join(bounded_broadcast(keys), "country_year", "left_anti")
        .groupBy("nationality", "year")
        .count()
        .withColumnRenamed("count", "num_rows")
    )
