"""Additive squad totals per club and year, and the club directory.

Totals are sums and counts only, so batch totals and streamed increments merge by
addition, and averages are taken when a report is read.  All counters come out of a
single ``groupBy``: Spark combines partial sums map-side, so a club with a third of
all rows sends one partial row per task through the shuffle, not its players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import decimal_edition_label, edition_label, team_year
from ..measures import RATINGS, REGIONS, SERVING_COLUMNS

TOTALS_COLUMNS = (
    "team_year", "club", "year", "num_players", "sum_wages_thousands",
    "sum_player_values_millions", *(r.total for r in RATINGS), *(r.total for r in REGIONS),
    "country_ratings", "game_version",
)


def team_totals(enriched: DataFrame, *, decimal_label: bool = False) -> DataFrame:
    """One row per (club, year) of enriched players.

    ``num_players`` counts rows, repeats included.  Sums skip nulls (all null gives
    null).  The value sum is exact (decimal) and rounded once, halves to even.
    Regions count exact confederation codes.  ``decimal_label`` writes the edition
    label as the legacy serving layer did (``GAME 2011.0``).
    """
    aggregates = [
        F.count(F.lit(1)).alias("num_players"),
        F.sum("wage").cast("long").alias("sum_wages_thousands"),
        F.bround(F.sum("value"), 0).cast("long").alias("sum_player_values_millions"),
        *[F.sum(r.player_column).cast("long").alias(r.total) for r in RATINGS],
        *[F.count_if(F.col("confederation") == r.confederation).alias(r.total) for r in REGIONS],
        F.sum("rank").cast("long").alias("country_ratings"),
    ]
    label = decimal_edition_label("year") if decimal_label else edition_label("year")
    return (
        enriched.groupBy("club", "year")
        .agg(*aggregates)
        .withColumn("team_year", team_year("club", "year"))
        .withColumn("game_version", label)
        .select(*TOTALS_COLUMNS)
    )


def serving_rows(totals: DataFrame, keep_club: bool = False) -> DataFrame:
    """Totals in the published serving layout: money sums renamed, club dropped."""
    renamed = totals.withColumnRenamed("sum_wages_thousands", "wages_money").withColumnRenamed(
        "sum_player_values_millions", "values_money"
    )
    columns = ("club", *SERVING_COLUMNS) if keep_club else SERVING_COLUMNS
    return renamed.select(*columns)


def team_directory(players: DataFrame) -> DataFrame:
    """Distinct clubs of the clean players, before any ranking match."""
    clubs = players.select("club").distinct()
    return clubs.select(F.col("club").alias("unique_team"), F.col("club").alias("team"))


def clubs_without_totals(directory: DataFrame, totals: DataFrame) -> DataFrame:
    """Directory clubs that have no totals row in any year."""
    return (
        directory.select(F.col("unique_team").alias("club"))
        .join(totals.select("club").distinct(), "club", "left_anti")
    )
