"""Cheaper players who are at least as good: a range join on ratings and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .partitioning import bounded_broadcast

RATINGS = ("overall", "pac", "sho", "pas", "dri", "def", "phy")
BIN = 5  # points of overall rating in one bin
LAST_BIN = 20  # holds all higher ratings too


def rating_bin(overall: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(LAST_BIN), F.floor(overall / BIN)))


def price_bin(euros: Column) -> Column:
    """The number of digits before the decimal point."""
    return F.length(F.floor(euros).cast("string"))


def replacements(players: DataFrame, club: str | None, most: int) -> DataFrame:
    """For each row of ``players`` (one edition, with value_euros) that is of ``club``, the ``most``
    cheapest players of other clubs with no lower rating and a lower price above 0.

    A player is entered in every bin of ratings and prices where a replacement can be, a candidate
    in its own bin alone, so a pair meets once and only near pairs meet.  Rows equal in all but
    row_index count once.
    """
    equal_in = [c for c in players.columns if c != "row_index"]
    once = players.groupBy(*equal_in).agg(F.min("row_index").alias("row_index"))
    priced = once.where("value_euros > 0").where(" and ".join(f"{r} is not null" for r in RATINGS))
    bins = F.sequence(rating_bin(F.col("overall")), F.lit(LAST_BIN).cast("long")), F.sequence(F.lit(1), price_bin(F.col("value_euros")))
    own = priced.where(F.col("club") == F.lit(club)).select(
        "row_index", "id", "name", "value_euros", *[F.col(r).alias(f"own_{r}") for r in RATINGS], F.explode(bins[0]).alias("rating_bin"), bins[1].alias("price_bins"))
    wanted = own.withColumn("price_bin", F.explode("price_bins")).drop("price_bins")
    candidates = priced.where(F.col("club") != F.lit(club)).select(
        *[F.col(c).alias(f"candidate_{c}") for c in ("row_index", "id", "name", "club", "overall", "value_euros")], *RATINGS,
        rating_bin(F.col("overall")).alias("rating_bin"), price_bin(F.col("value_euros")).alias("price_bin"))
    pairs = candidates.join(bounded_broadcast(wanted), ["rating_bin", "price_bin"]).where(F.col("candidate_id") != F.col("id"))
    for rating in RATINGS:
        pairs = pairs.where(F.col(rating) >= F.col(f"own_{rating}"))
    cheapest = Window.partitionBy("row_index").orderBy("candidate_value_euros", F.desc("candidate_overall"), "candidate_row_index")
    placed = pairs.where("candidate_value_euros < value_euros").withColumn("place", F.row_number().over(cheapest)).where(F.col("place") <= most)
    return placed.select(
        "row_index", "place", "id", "name", "value_euros", "candidate_row_index", "candidate_id", "candidate_name", "candidate_club",
        "candidate_overall", "candidate_value_euros")
