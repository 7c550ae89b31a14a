"""Typing and cleaning the landed player and ranking rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal, parse_integer
from .partitioning import deal_out, spread_for_cpu_work

# Club values that mark a missing club on the ratings site: empty text and three
# placeholder ids.  A null club is dropped as well.
PLACEHOLDER_CLUBS = ("", "111648", "113974", "114912")

_INT_PLAYER_FIELDS = ("age", "overall", "potential", "wage", "pac", "sho", "pas", "dri", "def", "phy")


def _typed_player_columns() -> list[Column]:
    ints = {f: parse_integer(f).alias(f) for f in _INT_PLAYER_FIELDS}
    return [
        parse_integer("row_index", "bigint").alias("row_index"),
        F.col("id"),
        F.col("name"),
        ints["age"],
        F.col("nationality"),
        ints["overall"],
        ints["potential"],
        F.col("club"),
        parse_decimal("value").alias("value"),
        ints["wage"],
        ints["pac"], ints["sho"], ints["pas"], ints["dri"], ints["def"], ints["phy"],
        F.col("game_version"),
        parse_integer("year").alias("year"),
    ]


def type_players(landed: DataFrame) -> DataFrame:
    """Every landed player row with its text cast to the declared types.

    Numbers that do not parse become null; text columns are kept unchanged.
    """
    return spread_for_cpu_work(landed).select(*_typed_player_columns())


def has_valid_club(club: Column | str = "club", excluded=PLACEHOLDER_CLUBS) -> Column:
    c = F.col(club) if isinstance(club, str) else club
    return c.isNotNull() & ~c.isin(*excluded)


def clean_players(landed: DataFrame, excluded=PLACEHOLDER_CLUBS, edition: str | None = None) -> DataFrame:
    """Typed players with a real club, keyed by ``country_year``.

    ``country_year`` is the nationality followed directly by the landed year text.
    Repeated rows are kept: each landed line is one squad member.  With ``edition``, only its players:
    they lie together in the landed table and are dealt out first.
    """
    rows = spread_for_cpu_work(landed) if edition is None else deal_out(landed.where(F.col("game_version") == F.lit(edition)))
    return rows.filter(has_valid_club("club", excluded)).select(
        F.concat(F.col("nationality"), F.col("year")).alias("country_year"),
        *_typed_player_columns(),
    )


def rejected_players(landed: DataFrame, excluded=PLACEHOLDER_CLUBS) -> DataFrame:
    """The landed rows that :func:`clean_players` drops, with their club."""
    return landed.filter(~has_valid_club("club", excluded)).select(
        parse_integer("row_index", "bigint").alias("row_index"), "club"
    )


def clean_rankings(landed: DataFrame) -> DataFrame:
    """Typed ranking releases with the release date cut to a year.

    ``country_year`` is the country name followed directly by the first four
    characters of the release date.
    """
    year_text = F.substring("rank_date", 1, 4)
    return landed.select(
        F.concat(F.col("country_full"), year_text).alias("country_year"),
        parse_integer("id").alias("id"),
        parse_integer("rank").alias("rank"),
        F.col("country_full").alias("nationality"),
        F.col("country_abrv"),
        parse_integer("total_points").alias("total_points"),
        parse_integer("previous_points").alias("previous_points"),
        parse_integer("rank_change").alias("rank_change"),
        F.col("confederation"),
        parse_integer(year_text).alias("year"),
    )
