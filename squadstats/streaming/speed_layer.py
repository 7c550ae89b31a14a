"""Speed layer: fold every valid new-player message into per-club-year increments.

The stream reads the topic (Kafka, or a folder of message files) and, in
``foreachBatch``, decodes each micro-batch once and writes three things under a state
folder::

    increments/batch=N   per-message counter increments (valid messages)
    key_totals/batch=N   the same increments summed per (club, year)
    rejects/batch=N      invalid messages with their reason
    commits/batch=N      a marker written last, once all three are complete

Readers only see batches with a marker, so half-written increments are hidden.  A
batch that Spark runs again after a failure overwrites its own folders, or is skipped
when its marker already exists, so every message counts exactly once; the stream's
checkpoint (also under the state folder) makes a stop and restart resume where it
stopped.  Batch ids restart with a new checkpoint, so one state folder belongs to one
checkpoint; a replay uses a new state folder.

Serving reads the per-key sums; the per-message increments keep ``msg_offset`` and the
message's partition of the topic, so a reader can merge exactly the messages after a batch refresh point, reading only the
batches that hold such messages.  There is no event-time window or watermark: ``year`` is a key, and a
message for any year counts whenever it arrives.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .._shipping import print_lines
from ..operators import events as E
from ..operators.partitioning import spread_for_cpu_work
from ..schemas import MESSAGE_SCHEMA
from .offsets import PARTITION, STORED_PLACE, Place, is_after, with_partition

#: Micro-batches after which the key totals are folded into one table.
COMPACT_EVERY = 500

_DELTA_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType()), T.StructField("club", T.StringType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in E.DELTA_COLUMNS[3:]] + [T.StructField(PARTITION, T.IntegerType())]
)
_KEY_TOTALS_SCHEMA = T.StructType(
    _DELTA_SCHEMA.fields[1:3] + [T.StructField(c, T.DecimalType(38, 0)) for c in E.DELTA_COLUMNS[3:]]
)
_REJECT_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType()), T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
     T.StructField(PARTITION, T.IntegerType())]
)


class SpeedLayer:
    """A speed layer bound to one state folder (checkpoint, increments, rejects)."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.checkpoint = f"{self.state_dir}/checkpoint"
        self.increments_path = f"{self.state_dir}/increments"
        self.key_totals_path = f"{self.state_dir}/key_totals"
        self.rejects_path = f"{self.state_dir}/rejects"
        self.commits_path = f"{self.state_dir}/commits"
        self.start_path = f"{self.state_dir}/start"
        self.compacted_path = f"{self.state_dir}/compacted"
        self.compactions_path = f"{self.state_dir}/compactions"

    # ----------------------------------------------------------------- sources
    def folder_source(self, topic_path: str, *, from_latest: bool = False, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int = 8 << 30) -> DataFrame:
        """Messages of a folder topic as a stream.

        ``from_latest`` skips exactly the files that the folder held when the layer first
        started; they are recorded in the state folder, so a restart skips the same.
        ``max_bytes_per_trigger`` bounds a micro-batch, so that a long backlog is taken in parts.
        """
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        if max_files_per_trigger:
            reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(topic_path)
        if from_latest:
            skipped = self._files_at_start(topic_path)
            stream = stream.select("*", F.col("_metadata.file_path").alias("file")).join(skipped, "file", "left_anti")
        return stream.select(*MESSAGE_SCHEMA.fieldNames())

    def kafka_source(self, bootstrap_servers: str, topic: str, *, from_latest: bool = False) -> DataFrame:
        """Messages of a Kafka topic as a stream (needs the Kafka connector)."""
        raw = (
            self.spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "latest" if from_latest else "earliest")
            .load()
        )
        return raw.select(
            F.col("partition").alias(PARTITION),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("created_at"),
            F.col("value").cast("string").alias("value"),
        )

    def _files_at_start(self, topic_path: str) -> DataFrame:
        """Files that the topic's folder held when the layer first started."""
        try:
            return self.spark.read.schema("file string").parquet(self.start_path)
        except AnalysisException:
            try:
                present = self.spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path)
                files = present.select(F.col("_metadata.file_path").alias("file")).distinct()
            except AnalysisException:  # no folder yet
                files = self.spark.createDataFrame([], "file string")
            files.coalesce(1).write.parquet(self.start_path)
            return self.spark.read.schema("file string").parquet(self.start_path)

    # ------------------------------------------------------------------- sink
    def _committed(self, batch_id: int) -> bool:
        try:
            self.spark.read.json(f"{self.commits_path}/batch={batch_id}")
            return True
        except AnalysisException:
            return False

    def _apply_batch(self, batch: DataFrame, batch_id: int, status_lines: bool) -> None:
        if self._committed(batch_id):
            return
        decoded = E.decode_messages(spread_for_cpu_work(with_partition(batch)), keep=(PARTITION,)).persist()
        try:
            deltas = E.event_deltas(E.valid_events(decoded, (PARTITION,)), (PARTITION,))
            deltas.write.mode("overwrite").parquet(f"{self.increments_path}/batch={batch_id}")
            E.summed_deltas(deltas).select(*_KEY_TOTALS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
                f"{self.key_totals_path}/batch={batch_id}"
            )
            E.rejected_messages(decoded, (PARTITION,)).write.mode("overwrite").parquet(f"{self.rejects_path}/batch={batch_id}")
            if status_lines:
                print_lines(E.status_lines(decoded), "line")
            highest = [tuple(r) for r in decoded.groupBy(PARTITION).agg(F.max("msg_offset")).collect()]  # a row for each partition of the topic
            marker = self.spark.createDataFrame([(batch_id, highest)], f"batch_id long, highest {STORED_PLACE}")
            marker.coalesce(1).write.mode("overwrite").json(f"{self.commits_path}/batch={batch_id}")
            if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
                self.compact()
        finally:
            decoded.unpersist()

    def start(self, messages: DataFrame, *, trigger: str | None = "2 seconds", available_now: bool = False,
              status_lines: bool = True) -> StreamingQuery:
        """Start folding ``messages`` into the state folder.

        Production runs a micro-batch every ``trigger``; ``available_now`` processes
        what the topic holds and stops.
        """
        writer = (
            messages.writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(lambda df, batch_id: self._apply_batch(df, batch_id, status_lines))
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif trigger:
            writer = writer.trigger(processingTime=trigger)
        return writer.start()

    def run_available(self, messages: DataFrame, status_lines: bool = True) -> None:
        """Apply everything the topic holds now, then stop."""
        query = self.start(messages, available_now=True, status_lines=status_lines)
        query.awaitTermination()

    # ---------------------------------------------------------------- readers
    def _committed_batches(self, after_offset: Place = None, after_batch: int | None = None,
                           up_to_batch: int | None = None) -> DataFrame | None:
        """Committed batch ids; with ``after_offset``, only batches holding a later
        message; ``after_batch`` and ``up_to_batch`` bound the batch ids."""
        try:
            commits = self.spark.read.schema(f"batch_id long, highest {STORED_PLACE}, batch long").json(self.commits_path)
        except AnalysisException:
            return None
        if after_offset is not None:
            commits = commits.filter(F.exists("highest", lambda last: is_after(after_offset, last.getField)))
        if after_batch is not None:
            commits = commits.filter(F.col("batch") > F.lit(after_batch))
        if up_to_batch is not None:
            commits = commits.filter(F.col("batch") <= F.lit(up_to_batch))
        return commits.select("batch")

    def _read_committed(self, path: str, schema: T.StructType, after_offset: Place = None,
                        after_batch: int | None = None, up_to_batch: int | None = None) -> DataFrame:
        commits = self._committed_batches(after_offset, after_batch, up_to_batch)
        if commits is None:
            return self.spark.createDataFrame([], schema)
        with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        try:
            data = self.spark.read.schema(with_batch).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return data.join(commits, "batch", "left_semi").select(*schema.fieldNames())

    def _last_compaction(self):
        """(generation, last batch folded in) of the latest completed compaction, or None."""
        try:
            record = self.spark.read.schema("generation long, through_batch long").json(self.compactions_path)
        except AnalysisException:
            return None
        row = record.orderBy(F.desc("generation")).first()
        return None if row is None else (row["generation"], row["through_batch"])

    def increments(self, after_offset: Place = None) -> DataFrame:
        """Committed per-message increments, optionally only after a message offset, or after
        one for each partition of the topic.

        Batches whose highest offset is not after ``after_offset`` are pruned by
        their commit marker, so their folders are not read at all.
        """
        deltas = self._read_committed(self.increments_path, _DELTA_SCHEMA, after_offset)
        if after_offset is not None:
            deltas = deltas.filter(is_after(after_offset))
        return deltas

    def key_totals(self) -> DataFrame:
        """Per-key sums of every committed message, pre-aggregated per micro-batch.

        Rows are partial sums (the latest compacted running totals, then one row per
        key and later batch); adding them per key gives the running totals.  Reading
        them costs keys times recent batches, not one row per message.
        """
        compaction = self._last_compaction()
        through = compaction[1] if compaction else None
        parts = self._read_committed(self.key_totals_path, _KEY_TOTALS_SCHEMA, after_batch=through)
        if compaction:
            folded = self.spark.read.schema(_KEY_TOTALS_SCHEMA).parquet(f"{self.compacted_path}/generation={compaction[0]}")
            parts = folded.unionByName(parts)
        return parts

    def compact(self) -> int | None:
        """Fold every committed batch into running totals per key, a new generation.

        A micro-batch every few seconds leaves many small folders; readers of a
        compacted state read one row per key plus only the batches committed after
        it.  The generation is written first and recorded afterwards, so a failed
        compaction leaves readers on the previous state.  Returns the last batch
        folded in, or None when nothing was committed.
        """
        previous = self._last_compaction()
        commits = self._committed_batches()
        if commits is None:
            return previous[1] if previous else None
        through = commits.agg(F.max("batch")).first()[0]
        if through is None or (previous and through <= previous[1]):
            return previous[1] if previous else None
        parts = self._read_committed(
            self.key_totals_path, _KEY_TOTALS_SCHEMA, after_batch=previous[1] if previous else None, up_to_batch=through
        )
        if previous:
            folded = self.spark.read.schema(_KEY_TOTALS_SCHEMA).parquet(f"{self.compacted_path}/generation={previous[0]}")
            parts = folded.unionByName(parts)
        generation = time.time_ns()
        running = E.summed_deltas(parts).select(*_KEY_TOTALS_SCHEMA.fieldNames())
        running.write.mode("errorifexists").parquet(f"{self.compacted_path}/generation={generation}")
        self.spark.createDataFrame([(generation, through)], "generation long, through_batch long").coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{self.compactions_path}/v={generation}")
        return through

    def rejects(self) -> DataFrame:
        """Committed rejected messages with their reason."""
        return self._read_committed(self.rejects_path, _REJECT_SCHEMA)

    def totals(self, after_offset: Place = None) -> DataFrame:
        """Running totals per (club, year): from the per-key sums, or, after a refresh
        offset, from the per-message increments later than it."""
        if after_offset is None:
            return E.stream_totals(self.key_totals())
        return E.stream_totals(self.increments(after_offset))


class StateRegistry:
    """Which speed-layer state folder serving reads, switched without deleting anything.

    Each switch appends a new version entry (a small JSON folder that appears whole
    when its write commits); readers take the entry with the highest version.  A
    replay builds a new state folder and then switches to it, which replaces the
    increments serving merges.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> str | None:
        """The state folder serving reads, or None before the first switch."""
        try:
            entries = self.spark.read.schema("version long, state_dir string").json(self.root)
        except AnalysisException:
            return None
        latest = entries.orderBy(F.desc("version")).select("state_dir").first()
        return None if latest is None else latest["state_dir"]

    def switch(self, state_dir: str) -> None:
        """Make ``state_dir`` the state serving reads from now on."""
        version = time.time_ns()
        self.spark.createDataFrame([(version, state_dir)], "version long, state_dir string").coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{self.root}/v={version}")
