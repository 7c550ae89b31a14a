"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.outputs import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b): the smallest id reachable from it.

    Each round joins every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars around the smallest ids are left.  The
    rounds grow with the logarithm of the longest path.  Each is written to the checkpoint
    folder.  A link of a node to itself gives that node; null ids are ignored.
    """
    known = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    loops = known.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"))
    stars = checkpoint(known.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while (now := _summary(stars)) != before:
        before = now
        both = stars.union(stars.select("low", "high"))
        smallest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        larger = (
            both.join(smallest, F.col("high") == F.col("node"))
            .where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        smallest = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        smaller = (
            larger.join(smallest, F.col("high") == F.col("node"))
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
            .where("high != low")
            .distinct()
        )
        stars = checkpoint(smaller)
    nodes = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component"))
    alone = loops.select("node", F.col("node").alias("component"))
    return nodes.union(centres).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _summary(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
