"""Physical plans: the ranking side is broadcast, lookups reach the Parquet scan,
and served lists come back in key order."""

from squadstats.operators import enrich, ingest, ranking
from squadstats.operators.partitioning import bounded_broadcast
from squadstats.plans import jobs, serving
from squadstats.plans.batch import BatchLayout, build_batch_view
from squadstats.sources.tables import landed_players, landed_rankings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_join_is_broadcast(spark, small):
    players = ingest.clean_players(landed_players(spark, small))
    best = ranking.best_rank(ingest.clean_rankings(landed_rankings(spark, small)))
    plan = _plan(enrich.enrich_players(players, best))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_club_lookup_is_pushed_to_the_scan(spark, small, tmp_path):
    view = build_batch_view(spark, landed_players(spark, small), landed_rankings(spark, small), BatchLayout(str(tmp_path / "batch")))
    looked_up = serving.history(view.serving, "North Varo")
    plan = _plan(looked_up)
    assert "PushedFilters: [IsNotNull(club), EqualTo(club,North Varo)]" in plan


def test_directory_and_history_are_ordered(spark, small):
    directory = [r["unique_team"] for r in jobs.team_directory(spark, small).collect()]
    assert directory == sorted(directory, key=lambda s: s.encode("utf-8"))
    history = [r["year"] for r in jobs.team_history(spark, small).collect()]
    assert history == sorted(history) and len(history) > 0


def test_history_excludes_clubs_that_only_start_with_the_name(spark, small):
    club = jobs.featured_club(spark, small)
    merged = jobs.merged_team_totals(spark, small)
    names = {r["club"] for r in serving.history(merged, club).select("club").collect()}
    assert names == {club}


def test_only_small_sides_are_broadcast(spark):
    rows = spark.range(100)
    side = rows.selectExpr("id", "repeat('x', 1000) as text", "array(repeat('y', 1000)) as texts", "cast(null as string) as nothing")
    hinted = lambda df: "BroadcastHashJoin" in rows.join(df, "id")._jdf.queryExecution().toString()
    with_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert hinted(bounded_broadcast(side))
        assert not hinted(bounded_broadcast(side, max_rows=99))
        assert not hinted(bounded_broadcast(side, max_bytes=200_000))
        assert hinted(bounded_broadcast(side, max_bytes=250_000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_limit)
