"""Derived views for the people who use and run the reports: year-on-year changes,
quarantine counts and scrape coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..measures import RATING_TOTALS
from . import events

CHANGED_COLUMNS = ("num_players", *RATING_TOTALS, "country_ratings", "wages_money", "values_money")


def year_on_year_changes(report: DataFrame) -> DataFrame:
    """For every report row, the change of each average against the same club's
    previous year with data (null in a club's first year or when either side is null).

    The window is partitioned by club and holds one row per year of that club, so
    its size is bounded by the number of editions, not by the number of players.
    """
    by_club = Window.partitionBy("club").orderBy("year")
    previous = {c: F.lag(c).over(by_club) for c in ("year", *CHANGED_COLUMNS)}
    return report.select(
        "club", "year",
        previous["year"].alias("previous_year"),
        *[(F.col(c) - previous[c]).alias(f"{c}_change") for c in CHANGED_COLUMNS],
    )


def quarantine_summary(player_rejects: DataFrame, message_rejects: DataFrame, page_rejects: DataFrame) -> DataFrame:
    """Rows set aside by each ingestion step, counted per source and reason."""
    players = player_rejects.select(
        F.lit("scraped_players").alias("source"),
        F.when(F.col("club").isNull(), F.lit("missing_club"))
        .when(F.col("club") == "", F.lit("empty_club"))
        .otherwise(F.lit("placeholder_club")).alias("reason"),
    )
    messages = message_rejects.select(F.lit("player_messages").alias("source"), "reason")
    pages = page_rejects.select(F.lit("listing_pages").alias("source"), "reason")
    return players.unionByName(messages).unionByName(pages).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("num_rows")
    )


def edition_coverage(
    editions: DataFrame,
    manifest: DataFrame,
    usable: DataFrame,
    extracted: DataFrame,
    distinct_rows: DataFrame,
    landed: DataFrame,
) -> DataFrame:
    """Per edition: expected and usable listing pages, rows extracted from the stored
    pages, distinct rows among them, and rows in the landed player table under the
    same label.  Each input is aggregated per edition before the (small) joins.
    """
    expected = manifest.groupBy("roster_id").agg(F.count(F.lit(1)).alias("expected_pages"))
    in_manifest = usable.join(manifest.select("url"), "url", "left_semi")
    fetched = in_manifest.groupBy("roster_id").agg(F.count(F.lit(1)).alias("usable_pages"))
    rows = extracted.groupBy(F.col("game_version").alias("label")).agg(F.count(F.lit(1)).alias("extracted_rows"))
    distinct = distinct_rows.groupBy(F.col("game_version").alias("label")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    landed_rows = landed.groupBy(F.col("game_version").alias("label")).agg(F.count(F.lit(1)).alias("landed_rows"))
    zero = F.lit(0).cast("long")
    return (
        editions.select("roster_id", "label", "year")
        .join(expected, "roster_id", "left")
        .join(fetched, "roster_id", "left")
        .join(rows, "label", "left")
        .join(distinct, "label", "left")
        .join(landed_rows, "label", "left")
        .select(
            "roster_id", "label", "year",
            *[F.coalesce(F.col(c), zero).alias(c) for c in ("expected_pages", "usable_pages", "extracted_rows", "distinct_rows", "landed_rows")],
        )
    )


def rejected_submissions_by_day(submissions: DataFrame) -> DataFrame:
    """Distinct form submissions whose message would be rejected, per UTC day of
    submission and first reason, to watch the quality of the new-player form."""
    encoded = events.encode_submissions(submissions).withColumnRenamed("submission_id", "msg_offset")
    decoded = events.decode_messages(encoded, keep=("submitted_at",))
    utc_day = F.to_date(F.to_utc_timestamp(F.col("submitted_at"), F.current_timezone()))
    return (
        decoded.filter(F.col("reason").isNotNull())
        .groupBy(utc_day.alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("num_submissions"))
    )
