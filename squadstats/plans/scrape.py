"""Scraping job on stored pages: usable listing pages to the landed player CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import pages
from ..schemas import PLAYER_FIELDS, all_text
from ..sources.csv_files import read_csv, write_csv

# Layout of the extracted player CSV, typed.
EXTRACTED_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("overall", T.IntegerType()),
        T.StructField("potential", T.IntegerType()),
        T.StructField("club", T.StringType()),
        T.StructField("value", T.DecimalType(18, 4)),
        T.StructField("wage", T.IntegerType()),
        *[T.StructField(f, T.IntegerType()) for f in ("pac", "sho", "pas", "dri", "def", "phy")],
        T.StructField("game_version", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def scrape_pages(parsed: DataFrame, editions: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Numbered, deduplicated player rows of the usable pages' ``parsed`` rows.

    ``legacy`` strips money suffixes without scaling and dates the 09
    edition one year late, as the legacy scraper did.
    """
    if legacy:
        editions = pages.dated_editions(editions, pages.LATE_DATED_EDITIONS)
    rows = pages.extract_players(parsed, editions, stripped_money=legacy)
    return pages.number_players(rows)


def land_players_csv(spark: SparkSession, players: DataFrame, path: str) -> DataFrame:
    """Write numbered player rows as the player CSV (index first, one header line per
    file) and return the landed file read back with its types.
    """
    write_csv(players.select(*EXTRACTED_SCHEMA.fieldNames()), path)
    return read_csv(spark, path, EXTRACTED_SCHEMA)


def read_landed_players_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """The player CSV as landed text, bound by position to the 18 player fields.

    Several landing folders (one per scraping run or edition) are read as one
    table, the equivalent of a UNION ALL by column.
    """
    return read_csv(spark, list(paths), all_text(PLAYER_FIELDS))

