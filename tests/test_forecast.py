"""Forecasts use earlier editions alone and beat the last rating."""

from pyspark.sql import functions as F

from squadstats.operators.forecast import forecast_ratings
from squadstats.plans import jobs


def rows(df):
    return {r["id"]: tuple(r)[1:] for r in df.collect()}


def test_forecasts(spark, data_dir):
    players = jobs.players_ingest(spark, str(data_dir / "sf0.1")).cache()
    versions = sorted(r[0] for r in players.select("game_version").distinct().collect())
    for target in (versions[-1], versions[6]):
        before = versions[versions.index(target) - 1]
        best = lambda version: {r["id"]: r["overall"] for r in players.where(F.col("game_version") == version).groupBy("id").agg(F.max("overall").alias("overall")).where("overall is not null").collect()}
        last, actual = best(before), best(target)
        found = rows(forecast_ratings(players, target))
        assert {k: (v[0], v[2]) for k, v in found.items()} == {k: (v, actual.get(k)) for k, v in last.items()}
        both = [v for v in found.values() if v[2] is not None]
        error = lambda place: sum(abs(v[place] - v[2]) for v in both) / len(both)
        assert len(both) > 1000 and error(1) < error(0), (error(1), error(0))
        # Later rows change nothing, and neither does the way rows are divided.
        altered = players.where(F.col("game_version") < target).repartition(7).unionByName(players.where(F.col("game_version") == target).withColumn("overall", F.lit(1)))
        assert {k: v[:2] for k, v in rows(forecast_ratings(altered, target)).items()} == {k: v[:2] for k, v in found.items()}


def test_forecasts_of_new_and_first_editions(spark, small):
    players = jobs.players_ingest(spark, small)
    ahead = forecast_ratings(players, "GAME 99")
    assert ahead.where("actual_overall is not null or predicted_overall is null").isEmpty() and not ahead.isEmpty()
    assert forecast_ratings(players, players.agg(F.min("game_version")).first()[0]).isEmpty()
    assert forecast_ratings(players.limit(0), "GAME 99").isEmpty()
