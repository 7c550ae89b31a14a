"""Column functions on small hand-made rows, including awkward ones."""

from decimal import Decimal
from squadstats.functions.keys import decimal_edition_label, edition_label, key_club, key_year_text, team_year
from squadstats.functions.numbers import parse_decimal, parse_integer, parse_strict_long


def _one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_integer(spark):
    values = ["7", " 7 ", "+5", "-3", "007", "", None, "7.5", "1e3", "abc", "99999999999", "\t7", "7 7"]
    got = [r[0] for r in _one_column(spark, values).select(parse_integer("s")).collect()]
    assert got == [7, 7, 5, -3, 7, None, None, None, None, None, None, None, None]


def test_parse_decimal(spark):
    values = ["1.5", " 975.0 ", "0", "-2.25", ".5", "5.", "", None, "1,5", "1e3", "1.23456"]
    got = [r[0] for r in _one_column(spark, values).select(parse_decimal("s")).collect()]
    assert got == [
        Decimal("1.5"), Decimal("975.0"), Decimal("0"), Decimal("-2.25"), Decimal("0.5"),
        Decimal("5"), None, None, None, None, Decimal("1.2346"),
    ]


def test_parse_strict_long_rejects_padding(spark):
    values = ["71", "+71", "-71", " 71", "71 ", "7.5", "", "n/a", "99999999999999999999"]
    got = [r[0] for r in _one_column(spark, values).select(parse_strict_long("s")).collect()]
    assert got == [71, 71, -71, None, None, None, None, None, None]


def test_keys_split_at_last_bang(spark):
    df = spark.createDataFrame(
        [("North FC!2010",), ("Go!Ahead Tessel!2012",), ("NoBang",), (None,)], "k string"
    )
    got = [tuple(r) for r in df.select(key_club("k"), key_year_text("k")).collect()]
    assert got == [("North FC", "2010"), ("Go!Ahead Tessel", "2012"), (None, None), (None, None)]
    joined = spark.createDataFrame([("A", 2010), (None, 2010)], "c string, y int").select(team_year("c", "y"))
    assert [r[0] for r in joined.collect()] == ["A!2010", None]


def test_edition_labels(spark):
    df = spark.createDataFrame([(2010,), (2098,), (2099,), (2005,)], "y int")
    got = [tuple(r) for r in df.select(edition_label("y"), decimal_edition_label("y")).collect()]
    assert got == [
        ("GAME 11", "GAME 2011.0"), ("GAME 99", "GAME 2099.0"),
        ("GAME 00", "GAME 2100.0"), ("GAME 06", "GAME 2006.0"),
    ]
