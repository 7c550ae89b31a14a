"""Streams that keep what each micro-batch finds in a folder of its own.

Spark runs a micro-batch again, with the same rows and the same state, if it did not finish.  It then
writes the same folder anew, so nothing is lost or counted twice over a stop and restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

#: Input of one micro-batch at most, so that a long backlog is taken in parts.
BATCH_BYTES = 8 << 30


def stored_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The Parquet files at ``path`` (a folder, or a glob) as a stream."""
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(spark.read.parquet(path).schema).option(limit[0], str(limit[1])).parquet(path)


def keep_batches(stream: DataFrame, folder: str, found: Callable[[DataFrame], DataFrame], mode: str = "append", trigger: str | None = None) -> StreamingQuery:
    """Start writing ``found`` of each micro-batch under ``folder``.  With a ``trigger`` such as "10
    seconds" it runs until stopped; without, it takes what there is and ends.
    """
    def write(batch: DataFrame, number: int) -> None:
        found(batch).write.mode("overwrite").parquet(f"{folder}/batches/batch={number}")

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)
    return writer.trigger(processingTime=trigger).start() if trigger else writer.trigger(availableNow=True).start()


def kept_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all micro-batches so far, with the columns of the DDL string ``schema``."""
    try:
        return spark.read.schema(schema).parquet(f"{folder}/batches")
    except AnalysisException:  # no micro-batch yet
        return spark.createDataFrame([], schema)
