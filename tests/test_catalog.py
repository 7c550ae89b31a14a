"""Published tables in the catalog, ORC output and several landings read as one."""

from squadstats.plans import scrape
from squadstats.plans.batch import BatchLayout, build_batch_view, register_in_catalog
from squadstats.sources.csv_files import write_csv
from squadstats.sources.tables import landed_players, landed_rankings


def test_views_and_external_tables(spark, small, tmp_path):
    layout = BatchLayout(str(tmp_path / "batch"))
    view = build_batch_view(spark, landed_players(spark, small), landed_rankings(spark, small), layout)
    names = register_in_catalog(spark, layout)
    assert "team_totals" in names
    by_sql = spark.sql("SELECT count(*) FROM team_totals").first()[0]
    assert by_sql == view.team_totals.count()
    spark.sql("CREATE DATABASE IF NOT EXISTS squads_test")
    tables = register_in_catalog(spark, layout, database="squads_test")
    assert spark.table("squads_test.serving").count() == view.serving.count()
    assert len(tables) == 6


def test_orc_layout(spark, small, tmp_path):
    layout = BatchLayout(str(tmp_path / "orc"))
    view = build_batch_view(spark, landed_players(spark, small), landed_rankings(spark, small), layout, fmt="orc")
    assert spark.read.orc(layout.team_totals).count() == view.team_totals.count() > 0


def test_several_landings_read_as_one(spark, small, tmp_path):
    players = landed_players(spark, small)
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    write_csv(players.filter("game_version < 'GAME 12'"), first)
    write_csv(players.filter("game_version >= 'GAME 12'"), second)
    both = scrape.read_landed_players_csv(spark, first, second)
    assert both.count() == players.count()
    assert both.columns == players.columns
