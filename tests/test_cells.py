"""Serving rows survive the long cell layout and back."""

from squadstats.measures import SERVING_COLUMNS
from squadstats.operators import cells


def test_cells_round_trip_with_nulls(spark):
    ddl = ", ".join(
        f"{c} {'string' if c in ('team_year', 'game_version') else 'int' if c == 'year' else 'bigint'}"
        for c in SERVING_COLUMNS
    )
    values = [
        ("Go!Ahead!2010", 2010, *range(1, 18), -3, "GAME 11"),
        ("B!2011", 2011, 5, None, None, *range(14), 7, None),
    ]
    serving = spark.createDataFrame(values, ddl)
    long = cells.to_cells(serving)
    assert long.filter("value is null").count() == 0
    assert long.filter("key = 'B!2011'").count() == 20 - 3
    extra = spark.createDataFrame([("B!2011", "stats:unknown", "9"), ("B!2011", "other:year", "1")], "key string, column string, value string")
    back = cells.from_cells(long.unionByName(extra))
    assert sorted(tuple(r) for r in back.collect()) == sorted(values)
