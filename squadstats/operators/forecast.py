"""Forecasting players' ratings in an edition from earlier editions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a change of rating is explained by: the rating itself, room to the player's potential, the
#: change before, and age, also squared.  A missing value counts as no room, no change, or this age.
USUAL_AGE = 25
FEATURES = ("one", "last_overall", "room", "trend", "age", "age_squared")


def rated_editions(players: DataFrame, target: str) -> tuple[DataFrame, int]:
    """(id, edition, features, next_overall) for each player and edition before ``target``, and the
    number of the last one.  ``next_overall`` is the rating in the edition that follows.
    """
    versions = [r[0] for r in players.select("game_version").distinct().where(F.col("game_version") <= target).collect()]  # a row for each edition
    earlier = sorted(v for v in versions if v < target)
    number = F.create_map(*[F.lit(x) for i, v in enumerate([*earlier, target]) for x in (v, i)])
    known = players.where(F.col("game_version") <= target).withColumn("edition", number[F.col("game_version")])
    best = known.groupBy("id", "edition").agg(*[F.max(c).alias(c) for c in ("overall", "potential", "age")]).where("overall is not null")
    in_order = Window.partitionBy("id").orderBy("edition")
    near = lambda change: F.greatest(F.lit(-30), F.least(F.lit(30), change)).cast("long")
    age = F.greatest(F.lit(15), F.least(F.lit(45), F.coalesce("age", F.lit(USUAL_AGE)))).cast("long")
    seen = best.select(
        "id", "edition", F.lit(1).cast("long").alias("one"), F.col("overall").cast("long").alias("last_overall"),
        near(F.coalesce(F.col("potential") - F.col("overall"), F.lit(0))).alias("room"),
        near(F.col("overall") - F.coalesce(F.lag("overall").over(in_order), "overall")).alias("trend"),
        age.alias("age"), (age * age).alias("age_squared"),
        F.when(F.lead("edition").over(in_order) == F.col("edition") + 1, F.lead("overall").over(in_order)).alias("next_overall"))
    return seen, len(earlier) - 1


def forecast_ratings(players: DataFrame, target: str) -> DataFrame:
    """(id, last_overall, predicted_overall, actual_overall) of each player rated in the last edition
    before ``target``; the actual rating is null if the player has none there, or it hasn't appeared.

    The changes between all earlier editions are fitted by least squares.  The sums behind that are
    whole numbers, so the same rows give the same forecasts however Spark divides them.
    """
    seen, last = rated_editions(players, target)
    change = (F.col("next_overall") - F.col("last_overall")).cast("long")
    learned = seen.where((F.col("edition") < last) & F.col("next_overall").isNotNull())
    products = [F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES] + [F.sum(F.col(a) * change) for a in FEATURES]
    sums = np.array([float(x or 0) for x in learned.agg(*[p.alias(str(i)) for i, p in enumerate(products)]).first()])
    n = len(FEATURES)
    weights = np.linalg.lstsq(sums[: n * n].reshape(n, n), sums[n * n :], rcond=1e-12)[0]
    predicted = F.col("last_overall") + sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights)), F.lit(0.0))
    return seen.where(F.col("edition") == last).select(
        "id", F.col("last_overall").cast("int").alias("last_overall"), F.round(predicted, 6).alias("predicted_overall"), F.col("next_overall").alias("actual_overall"))
