"""Joining rows whose spans of time overlap, and finding such spans in yearly or dated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.outputs import checkpoint
from .partitioning import bounded_broadcast

BUCKET_DAYS = 366


def _bucket(day: Column, width: int) -> Column:
    return F.floor(F.unix_date(day) / width)


def overlap_join(rows: DataFrame, spans: DataFrame, key: str, own: tuple[str, str], other: tuple[str, str], width: int = BUCKET_DAYS) -> DataFrame:
    """Each pair of a row and a span that have the same ``key`` and at least one day in common.

    ``own`` and ``other`` name the columns with the first and the last day of ``rows`` and of
    ``spans``; both days belong to the time.  A last day of null means that the time has not ended.
    Without a key or a first day, or with a last day before the first, a row meets nothing.

    Time is cut into buckets of ``width`` days.  Both sides are entered in every bucket that they
    touch, so only rows near each other are compared, and a pair counts in the first bucket
    that both touch, so it comes once.
    """
    sides = (checkpoint(_valid(rows, key, own)), own), (checkpoint(_valid(spans, key, other)), other)
    # No pair counts in a bucket after the last in which a row or span begins.
    last = max(df.agg(F.coalesce(F.max(_bucket(F.col(days[0]), width)), F.lit(0))).first()[0] for df, days in sides)

    def entered(df: DataFrame, days: tuple[str, str], first: str) -> DataFrame:
        begins = _bucket(F.col(days[0]), width)
        ends = F.least(F.coalesce(_bucket(F.col(days[1]), width), F.lit(last)), F.lit(last))
        return df.withColumn(first, begins).where(begins <= ends).withColumn("_bucket", F.explode(F.sequence(begins, ends)))

    left, right = (entered(df, days, first) for (df, days), first in zip(sides, ("_own_first", "_other_first")))
    together = left.join(bounded_broadcast(right), [key, "_bucket"]).where(F.col("_bucket") == F.greatest("_own_first", "_other_first"))
    begin_in_time = [F.col(a).isNull() | (F.col(b) <= F.col(a)) for a, b in ((own[1], other[0]), (other[1], own[0]))]
    return together.where(begin_in_time[0] & begin_in_time[1]).drop("_bucket", "_own_first", "_other_first")


def _valid(df: DataFrame, key: str, days: tuple[str, str]) -> DataFrame:
    first, last = map(F.col, days)
    return df.where(F.col(key).isNotNull() & first.isNotNull() & (last.isNull() | (last >= first)))


def club_stints(players: DataFrame) -> DataFrame:
    """(id, club, country_id, nationality, first_year, last_year): each unbroken run of years in which
    ``players`` has a player at a club.
    """
    years = players.where("id is not null and club is not null and year is not null")
    years = years.groupBy("id", "club", "country_id", "year").agg(F.min("nationality").alias("nationality"))
    in_order = Window.partitionBy("id", "club", "country_id").orderBy("year")
    # In an unbroken run, the year grows as fast as its place.
    runs = years.withColumn("run", F.col("year") - F.row_number().over(in_order))
    return runs.groupBy("id", "club", "country_id", "run").agg(
        F.min("nationality").alias("nationality"), F.min("year").alias("first_year"), F.max("year").alias("last_year")).drop("run")


def top_spells(ranks: DataFrame, places: int) -> DataFrame:
    """(country_id, spell_from, spell_to): each time in which a country was among the first ``places``
    of the rankings.  A rank holds until the day before the country's next one; the last has no end.

    ``ranks`` has country_id, day (ISO text) and rank_in_force, one row for each country and day.
    """
    by_day = Window.partitionBy("country_id").orderBy("day")
    on_top = F.col("rank_in_force") <= places
    turns = ranks.withColumn("on_top", on_top).withColumn("before", F.lag("on_top", 1, False).over(by_day)).where("on_top != before")
    ended = turns.withColumn("next", F.lead("day").over(by_day)).where("on_top")
    return ended.select("country_id", F.to_date("day").alias("spell_from"), F.date_sub(F.to_date("next"), 1).alias("spell_to"))


def stints_in_spells(stints: DataFrame, spells: DataFrame) -> DataFrame:
    """Each stint with each spell of the player's country that it overlaps, and the days they share.

    A stint lasts from the first day of its first year to the last day of its last year.
    """
    dated = stints.withColumns({"stint_from": F.make_date("first_year", F.lit(1), F.lit(1)), "stint_to": F.make_date("last_year", F.lit(12), F.lit(31))})
    shared = overlap_join(dated, spells, "country_id", ("stint_from", "stint_to"), ("spell_from", "spell_to"))
    days = F.date_diff(F.least("stint_to", "spell_to"), F.greatest("stint_from", "spell_from")) + 1
    return shared.select(
        "id", "club", "country_id", "nationality", "first_year", "last_year", "spell_from", "spell_to", days.cast("long").alias("shared_days"))
