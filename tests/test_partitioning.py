"""Running sums over ranges of rows, compared with the plainest program that gives them."""

from random import Random

from pyspark.sql import functions as F

from squadstats.operators.partitioning import with_sum_before


def test_sums_before_across_many_partitions(spark):
    random = Random(4)
    rows = [(team, value, random.randint(0, 9)) for team in ("a", "b", None) for value in random.sample(range(1000), 1 if team == "b" else 300)]
    df = spark.createDataFrame(rows, "team string, value int, n long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_sum_before(df, ["team"], F.desc("value"), "n", "before")
        assert got.columns == ["team", "value", "n", "before"]
        found = {tuple(r) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {(t, v, n, sum(m for u, w, m in rows if u == t and w > v)) for t, v, n in rows}


def test_sums_before_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "team string, value int, n long")
    assert with_sum_before(empty, ["team"], F.asc("value"), "n", "before").isEmpty()
