"""The new-player topic: Kafka in production, a folder of Parquet files offline.

A folder topic holds rows ``(msg_offset, created_at, value)``.  Without a broker to
assign offsets, a publisher uses an id that increases with arrival (the submission
id) as the offset.  Messages carry no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MESSAGE_SCHEMA


def as_topic_messages(published: DataFrame, offset_column: str, time_column: str | None = None) -> DataFrame:
    """Messages in the folder-topic layout, offsets taken from ``offset_column``."""
    created = F.col(time_column) if time_column else F.current_timestamp()
    return published.select(
        F.col(offset_column).cast("long").alias("msg_offset"),
        created.cast("timestamp").alias("created_at"),
        F.col("value").cast("string").alias("value"),
    )


def append_to_folder_topic(messages: DataFrame, topic_path: str) -> None:
    """Append messages to a folder topic (one new file per partition)."""
    messages.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(topic_path)


def append_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append message values to a Kafka topic, without keys.

    Needs the Spark Kafka connector on the classpath.
    """
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
