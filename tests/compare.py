"""Comparing Spark results with DuckDB expected-rows SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "editions", "scraped_players", "listing_pages", "ranking_releases",
    "ranking_archives", "form_submissions", "player_messages",
)


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, Decimal)):
        d = Decimal(str(value))
        return "0" if d == 0 else format(d.normalize(), "f")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def difference(spark_rows, expected_rows, limit: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    a, b = normalized_rows(spark_rows), normalized_rows(expected_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, expected {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in expected: {only_b}"
    )
