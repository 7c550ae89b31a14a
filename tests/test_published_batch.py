"""The batch view found by name, editions reloaded into it, and reports looked up in it."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from squadstats.operators import enrich, merge, ranking, totals
from squadstats.operators.ingest import clean_players, clean_rankings
from squadstats.plans import batch as B
from squadstats.plans import jobs
from squadstats.plans.published import PublishedView
from squadstats.schemas import PLAYER_FIELDS
from squadstats.sources.tables import landed_rankings


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def totals_of(players, landed):
    best = ranking.best_rank(clean_rankings(landed))
    return B.serving_without_club(totals.serving_rows(totals.team_totals(enrich.enrich_players(players, best)), keep_club=True))


def test_an_edition_is_replaced_by_its_pages(spark, data_dir, small):
    editions = spark.read.parquet(f"{small}/editions.parquet")
    label = editions.agg(F.max("label")).first()[0]
    pages = jobs.page_scrape_extract_compat(spark, small).toDF(*PLAYER_FIELDS)
    scraped = clean_players(pages.select([F.col(c).cast("string") for c in pages.columns])).where(F.col("game_version") == label)
    kept = jobs.players_ingest(spark, small).where(F.col("game_version") != label)
    assert not scraped.isEmpty()
    expected = rows(totals_of(kept.unionByName(scraped), landed_rankings(spark, small)))
    reloaded = rows(jobs.edition_reload(spark, small))
    assert reloaded == expected != rows(jobs.batch_view_build(spark, small))
    assert rows(jobs.edition_reload(spark, small, "no such edition")) == rows(jobs.batch_view_build(spark, small))


def test_a_failed_reload_changes_nothing(spark, small, tmp_path):
    players, rankings = jobs.players_ingest(spark, small), landed_rankings(spark, small)
    path, label = str(tmp_path / "players"), players.agg(F.max("game_version")).first()[0]
    B.write_editions(players, path)
    stored = lambda: rows(spark.read.schema(players.schema).parquet(path).select(*players.columns))
    before = stored()
    fresh = players.where(F.col("game_version") == label).limit(20).withColumn("overall", F.lit(50))
    with pytest.raises(Exception, match="UNRESOLVED"):
        B.reload_edition(spark, path, label, fresh, rankings.drop("rank"), B.BatchLayout(str(tmp_path / "failed")))
    assert stored() == before == rows(players)
    for attempt in ("one", "two"):  # reloading the same rows again changes nothing more
        B.reload_edition(spark, path, label, fresh, rankings, B.BatchLayout(str(tmp_path / attempt)))
        assert stored() == rows(players.where(F.col("game_version") != label).unionByName(fresh))


def test_the_newest_build_is_found_by_name(spark, small):
    built = rows(jobs.batch_view_build(spark, small))
    # A reader that knows only the tables' folder, as in a later application.
    view = jobs.published_view(spark, small)
    assert rows(B.serving_without_club(view.rows())) == built
    earlier = view.folder()
    jobs.batch_view_build(spark, small)
    assert jobs.published_view(spark, small).folder() != earlier and spark.read.parquet(earlier).count() == built.total()


def test_a_report_reads_only_its_club(spark, small):
    jobs.batch_view_build(spark, small)
    club = jobs.featured_club(spark, small)
    assert [tuple(r) for r in jobs.published_club_report(spark, small).collect()] == [tuple(r) for r in jobs.team_report_serving(spark, small).collect()]
    served = jobs.published_view(spark, small).serve(jobs.event_deltas(spark, small), club)
    assert f"EqualTo(club,{club})" in served._jdf.queryExecution().executedPlan().toString()
    assert jobs.published_club_report(spark, small, "nobody").isEmpty()


def test_a_view_can_begin_with_streamed_players(spark, small, tmp_path):
    increments, serving = jobs.event_deltas(spark, small).cache(), jobs.published_view(spark, small).rows().limit(0)
    last = increments.agg(F.max("msg_offset")).first()[0]
    view = PublishedView(spark, str(tmp_path / "view"))
    expected = rows(merge.merge_totals(serving, increments))
    assert rows(view.serve(increments)) == expected
    assert rows(view.absorb(increments, last)) == expected and view.applied_offset() == last
