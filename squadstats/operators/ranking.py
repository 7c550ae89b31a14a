"""Best yearly ranking of each country.

Rankings are reduced to one row per country and year before they meet the players,
so the join side is bounded by countries x years whatever the release frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ranked(rankings: DataFrame) -> DataFrame:
    return rankings.filter(F.col("rank").isNotNull())


def best_rank(rankings: DataFrame) -> DataFrame:
    """Lowest rank per ``country_year`` with the confederation held at that rank.

    When rows with the best rank disagree on the confederation, the first in
    code-point order wins, so the result does not depend on row order.
    """
    best = F.min(F.struct("rank", "confederation"))
    return (
        _ranked(rankings)
        .groupBy("country_year", "year")
        .agg(best.alias("best"))
        .select("country_year", "best.rank", "best.confederation", "year")
    )


def best_rank_fanned_out(rankings: DataFrame) -> DataFrame:
    """Best rank as the legacy batch view joined it back: one row per confederation
    the country held that year, each with the year's lowest rank.
    """
    per_year = (
        _ranked(rankings)
        .groupBy("country_year", "year")
        .agg(
            F.min("rank").alias("rank"),
            F.array_sort(F.collect_set("confederation")).alias("confederations"),
        )
    )
    return per_year.select(
        "country_year", "rank", F.explode("confederations").alias("confederation"), "year"
    )


def confederation_conflicts(rankings: DataFrame) -> DataFrame:
    """Country-years listed under more than one confederation."""
    return (
        _ranked(rankings)
        .groupBy("country_year")
        .agg(
            F.min("nationality").alias("nationality"),
            F.min("year").alias("year"),
            F.array_sort(F.collect_set("confederation")).alias("confederations"),
            F.min("rank").alias("rank"),
        )
        .filter(F.size("confederations") >= 2)
    )
