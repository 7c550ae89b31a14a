"""Serving view: batch totals plus streamed increments.

Both sides are unioned and summed in one ``groupBy`` (no join), so keys present on
only one side need no special case and a hot club is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import edition_label, key_club, team_year
from ..measures import MERGED_COLUMNS, SHARED_COUNTERS


def merge_totals(serving: DataFrame, deltas: DataFrame, *, stream_adds_country: bool = True) -> DataFrame:
    """One row per (club, year) on either side; each counter is the sum of both sides.

    ``serving`` holds published batch rows (``team_year`` and counters, optionally a
    ``club`` column); ``deltas`` holds per-message (or pre-summed) increments with
    ``club`` and ``year``.  ``values_money`` and the label come from the batch; keys
    seen only on the stream get the label of their year.  With
    ``stream_adds_country=False`` streamed country ranks are ignored, as the legacy
    speed layer wrote them to a counter no reader used.
    """
    club = F.col("club") if "club" in serving.columns else key_club("team_year")
    batch = serving.select(
        club.alias("club"), "year", *SHARED_COUNTERS, "values_money", "game_version"
    )
    stream_counters = [
        F.col(c).cast("decimal(38,0)").alias(c) if (c != "country_ratings" or stream_adds_country) else F.lit(None).cast("decimal(38,0)").alias(c)
        for c in SHARED_COUNTERS
    ]
    stream = deltas.select("club", "year", *stream_counters)
    combined = batch.unionByName(stream, allowMissingColumns=True)
    def total(c: str):
        """A sum that doesn't fit BIGINT is null, and leaves other clubs alone."""
        return F.sum(F.col(c).cast("decimal(38,0)")).try_cast("bigint").alias(c)

    merged = combined.groupBy("club", "year").agg(
        *map(total, (*SHARED_COUNTERS, "values_money")),
        F.max("game_version").alias("game_version"),
    )
    return merged.select(
        team_year("club", "year").alias("team_year"),
        "club",
        "year",
        *[c for c in MERGED_COLUMNS if c not in ("team_year", "club", "year", "game_version")],
        F.coalesce(F.col("game_version"), edition_label("year")).alias("game_version"),
    ).select(*MERGED_COLUMNS)
