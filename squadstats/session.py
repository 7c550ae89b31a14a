"""A Spark session with the settings these jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def create_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "squadstats",
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session: adaptive execution with skew splitting, UTC, no UI.

    ``shuffle_partitions`` should follow the cluster (about 2-3 per core); adaptive
    execution then coalesces small partitions and splits skewed ones at run time.
    ``settings`` adds or overrides configuration entries.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        defaults["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    defaults.update(settings or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
