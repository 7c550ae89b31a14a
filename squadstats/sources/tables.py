"""Stored input tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import PLAYER_FIELDS, RANKING_FIELDS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def bind_by_position(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Rename the columns of a landed table by position to a fixed layout."""
    if len(df.columns) != len(fields):
        raise ValueError(f"expected {len(fields)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*fields)


def landed_players(spark: SparkSession, folder: str) -> DataFrame:
    """The landed player rows, all text, bound by position to the 18 player fields."""
    return bind_by_position(read_table(spark, folder, "scraped_players"), PLAYER_FIELDS)


def landed_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The landed ranking releases, all text, bound by position to the 9 ranking fields."""
    return bind_by_position(read_table(spark, folder, "ranking_releases"), RANKING_FIELDS)
