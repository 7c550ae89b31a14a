"""Distinct players over any span of years, from small stored sketches instead of player rows.

A sketch (HyperLogLog) stands for the set of players of one club in one year.  Sketches merge:
the sketch of a span is the union of its years', and a new year only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the registers in a sketch; 4,096 of them take about 2 KB when full.
SKETCH_BITS = 12

#: Three standard errors of an estimate, as a share of the true count.
ERROR_BOUND = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def yearly_sketches(players: DataFrame) -> DataFrame:
    """(club, year, players): the sketch of the ids that ``players`` has for each club and year."""
    known = players.where("club is not null and year is not null and id is not null")
    return known.groupBy("club", "year").agg(F.hll_sketch_agg(F.col("id"), SKETCH_BITS).alias("players"))


def players_in_span(sketches: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """(club, num_players): about how many different players each club had in these years."""
    span = sketches.where(F.col("year").between(first_year, last_year))
    return span.groupBy("club").agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("num_players"))


def players_of_recent_years(sketches: DataFrame, years: int) -> DataFrame:
    """For each club and year with a squad: about how many players it had in that year, and how many
    different ones in the ``years`` years that end with it.

    Each sketch is sent to the years in which it counts, so unions are combined before the shuffle.
    """
    later = F.explode(F.sequence(F.col("year"), F.col("year") + (years - 1))).alias("until")
    own = F.when(F.col("year") == F.col("until"), F.col("players"))
    spans = sketches.select("club", "year", "players", later).groupBy("club", "until").agg(
        F.hll_sketch_estimate(F.max(own)).alias("num_players"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("num_players_in_span"))
    return spans.where("num_players is not null").select(
        "club", F.col("until").alias("year"), "num_players", "num_players_in_span")
