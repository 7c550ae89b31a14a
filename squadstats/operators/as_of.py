"""Joining each row with what was in force at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .partitioning import bounded_broadcast


def as_of_join(rows: DataFrame, history: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``rows`` with the ``value`` of the latest row of ``history`` that has the same ``key`` and a
    ``time`` no later than theirs; null if there is none.

    ``history`` has one value for each key and time.  Both sides are lined up by time and the last
    value is carried forward, so no row is compared with a range of others.  Of ``rows``, each key
    and time takes part once: a key that most rows share costs no more than a rare one.
    """
    moments = rows.select(key, time).distinct()
    both = history.select(key, time, F.col(value).alias("new"), F.lit(0).alias("asks")).unionByName(
        moments.select(key, time, F.lit(None).alias("new"), F.lit(1).alias("asks")))
    so_far = Window.partitionBy(key).orderBy(time, "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn(value, F.last("new", ignorenulls=True).over(so_far)).where("asks = 1").select(key, time, value)
    return rows.join(bounded_broadcast(carried), [key, time], "left")
