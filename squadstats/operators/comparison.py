"""Clubs against each other: two rivals year by year, and every club's place in its year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..measures import RATING_TOTALS
from ..sources.outputs import checkpoint
from .partitioning import bounded_broadcast, with_sum_before

COMPARED = (*RATING_TOTALS, "country_ratings", "wages_money", "values_money")
SKILLS = ("pace", "shooting", "passing", "dribbling", "defending", "physical")
STANDINGS = ("overall", "potential", *SKILLS)


def rival_comparison(report: DataFrame, club: str | None, rival: str | None) -> DataFrame:
    """A row for each year in which ``report`` has ``club`` or ``rival``: the measures of both
    and the club's less the rival's.
    """
    def side(name: str | None, column: str):
        return F.max(F.when(F.col("club") == F.lit(name), F.col(column)))

    either = report.filter((F.col("club") == F.lit(club)) | (F.col("club") == F.lit(rival)))
    measures = ("num_players", *COMPARED)
    years = either.groupBy("year").agg(*[side(club, c).alias(c) for c in measures], *[side(rival, c).alias(f"rival_{c}") for c in measures])
    compared = [(c, f"rival_{c}", (F.col(c) - F.col(f"rival_{c}")).alias(f"{c}_difference")) for c in COMPARED]
    return years.select(
        F.lit(club).cast("string").alias("club"), F.lit(rival).cast("string").alias("rival"), "year", "num_players", "rival_num_players",
        *[column for columns in compared for column in columns])


def standings(merged: DataFrame) -> DataFrame:
    """Each club's place among the clubs of its year by each average rating, and its weakest skill.

    Equal averages share a place; a club without a total has none and takes none.  Places follow
    from how many clubs have each average, so no task needs all clubs of a year.
    """
    average = lambda rating: F.struct(F.lit(rating).alias("rating"), (F.col(f"{rating}_ratings") / F.col("num_players").cast("double")).alias("average"))
    averages = checkpoint(merged.select("club", "year", F.inline(F.array(*map(average, STANDINGS)))))
    held = averages.where(F.col("average").isNotNull()).groupBy("year", "rating", "average").agg(F.count("*").alias("clubs"))
    better = with_sum_before(held, ["year", "rating"], F.desc("average"), "clubs", "better").select(
        F.col("year").alias("of_year"), F.col("rating").alias("by_rating"), F.col("average").alias("with_average"), "better")
    same = F.col("year").eqNullSafe(F.col("of_year")) & (F.col("rating") == F.col("by_rating")) & (F.col("average") == F.col("with_average"))
    place = lambda rating: F.max(F.when(F.col("rating") == rating, F.col("better") + 1)).alias(f"{rating}_standing")
    placed = averages.join(better, same, "left").groupBy("club", "year").agg(*map(place, STANDINGS))
    sizes = averages.where(F.col("rating") == STANDINGS[0]).groupBy(F.col("year").alias("of_year")).agg(F.count("*").alias("num_clubs"))
    lowest = F.greatest(*[f"{skill}_standing" for skill in SKILLS])
    weakest = reduce(lambda found, skill: found.when(F.col(f"{skill}_standing") == lowest, skill), SKILLS, F.when(F.lit(False), ""))
    return placed.join(bounded_broadcast(sizes), F.col("year").eqNullSafe(F.col("of_year"))).select(
        "club", "year", "num_clubs", *[f"{rating}_standing" for rating in STANDINGS], weakest.alias("weakest_skill"))
