"""Finishing totals into yearly squad reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.averages import dash_if_null, money_average, rounded_average
from ..measures import DISPLAY_COLUMNS, RATING_TOTALS, REGIONS, REPORT_COLUMNS, REPORT_REGIONS


def team_report(totals: DataFrame) -> DataFrame:
    """Averages per (club, year) from totals with ``wages_money``/``values_money`` sums.

    Ratings and country rank are divided by the head count and rounded halves away
    from zero.  Money averages are null when nothing was paid.  Region counts pass
    through without their ``num_`` prefix.
    """
    n = F.col("num_players")
    return totals.select(
        "year", "club", "game_version", "num_players",
        *[rounded_average(c, n).alias(c) for c in (*RATING_TOTALS, "country_ratings")],
        money_average("wages_money", n).alias("wages_money"),
        money_average("values_money", n).alias("values_money"),
        *[F.col(r.total).alias(name) for r, name in zip(REGIONS, REPORT_REGIONS)],
    ).select(*REPORT_COLUMNS)


def totals_for_report(totals: DataFrame) -> DataFrame:
    """Batch totals with the money sums under their serving names."""
    return totals.withColumnRenamed("sum_wages_thousands", "wages_money").withColumnRenamed(
        "sum_player_values_millions", "values_money"
    )


def display_report(report: DataFrame) -> DataFrame:
    """The nineteen displayed columns; a missing wage average shows as ``' - '``."""
    return report.withColumn("wages_money", dash_if_null("wages_money")).select(*DISPLAY_COLUMNS)
