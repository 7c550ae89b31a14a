"""Watching the new-player form: bursts of submissions, and submissions that never reach the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import events as E
from ..operators.as_of import as_of_join
from .batches import keep_batches, kept_batches

MICROS = 1_000_000
SLOTS = "team string, slot long, first timestamp, last timestamp, num_submissions long, num_valid long"


class SubmissionBursts:
    """Runs of submissions for one team, each within ``gap`` seconds of the one before.

    Submissions of one time slot as long as the gap always belong together.  So a micro-batch keeps
    one row for each team and slot that it has, however many submissions a flood brings, and bursts
    are put together from slots when they are read.  A late submission thereby corrects a burst
    already reported, or joins two.

    A submission logged again is recognised by its id, however much later.  Spark's state store
    holds all ids for that; with ``remember`` (such as "7 days") an id is forgotten when the latest
    submission is that much later, and a copy logged after that counts once more.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 600, remember: str | None = None) -> None:
        self.spark, self.folder, self.gap, self.remember = spark, folder.rstrip("/"), gap, remember

    def start(self, submissions: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start counting a stream of form submissions."""
        if self.remember:
            once = submissions.withWatermark("submitted_at", self.remember).dropDuplicatesWithinWatermark(["submission_id"])
        else:
            once = submissions.dropDuplicates(["submission_id"])
        return keep_batches(once, self.folder, self._by_slot, trigger=trigger)

    def _by_slot(self, batch: DataFrame) -> DataFrame:
        named = batch.where("team is not null and team != ''")
        encoded = E.encode_submissions(named, ("team",)).withColumnRenamed("submission_id", "msg_offset")
        micros, width = F.unix_micros("submitted_at"), F.lit(self.gap * MICROS)
        slot = F.call_function("div", micros - F.pmod(micros, width), width)
        decoded = E.decode_messages(encoded, ("team", "submitted_at")).withColumn("slot", slot)
        return decoded.groupBy("team", "slot").agg(
            F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"),
            F.count("*").alias("num_submissions"), F.count_if(F.col("reason").isNull()).alias("num_valid"))

    def bursts(self) -> DataFrame:
        """(team, burst_start, burst_end, num_submissions, num_valid) as of now, single submissions included."""
        parts = kept_batches(self.spark, self.folder, SLOTS)
        slots = parts.groupBy("team", "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("num_submissions").alias("num_submissions"), F.sum("num_valid").alias("num_valid"))
        in_order = Window.partitionBy("team").orderBy("slot")
        pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
        begins = slots.withColumn("begins", F.coalesce(pause >= self.gap * MICROS, F.lit(True)).cast("int"))
        numbered = begins.withColumn("burst", F.sum("begins").over(in_order))
        return numbered.groupBy("team", "burst").agg(
            F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
            F.sum("num_submissions").alias("num_submissions"), F.sum("num_valid").alias("num_valid")).drop("burst")


class DeliveryWatch:
    """Submissions whose message did not reach the topic within ``limit`` seconds.

    Submissions and messages are read as two streams, each of which keeps the content and time of
    its rows.  A report looks for the first message with a submission's content at or after its
    time.  So a message counts however late it is read, and no submission is reported before its
    limit has passed.  Contents are compared by their SHA-256 digests, which are far shorter to move.
    """

    SENT = "submission_id long, submitted_at timestamp, team string, year string, content string"
    ARRIVED = "content string, created_at timestamp"

    def __init__(self, spark: SparkSession, folder: str, limit: int = 3600) -> None:
        self.spark, self.folder, self.limit = spark, folder.rstrip("/"), limit

    def start(self, submissions: DataFrame, messages: DataFrame, trigger: str | None = None) -> list[StreamingQuery]:
        """Start reading the streams of form submissions and of topic messages."""
        sent = lambda batch: E.encode_submissions(batch, ("team", "year")).withColumnRenamed("value", "content")
        arrived = lambda batch: E.message_contents(batch, ("created_at",)).where("content is not null").select("content", "created_at")
        return [keep_batches(submissions, f"{self.folder}/sent", sent, trigger=trigger), keep_batches(messages, f"{self.folder}/arrived", arrived, trigger=trigger)]

    def undelivered(self, now: Column | None = None) -> DataFrame:
        """(submission_id, submitted_at, team, year) of each submission without an answer whose limit
        has passed ``now``, by default the present time.
        """
        limit = F.make_dt_interval(secs=F.lit(self.limit))
        digest = F.unhex(F.sha2("content", 256))
        sent = kept_batches(self.spark, f"{self.folder}/sent", self.SENT).withColumn("content", digest).dropDuplicates(["submission_id"])
        due = sent.where(F.col("submitted_at") + limit < (F.current_timestamp() if now is None else now))
        # Backwards in time, the first message after a submission is the latest one before it.
        backwards = lambda time: (-F.unix_micros(time)).alias("backwards")
        arrived = kept_batches(self.spark, f"{self.folder}/arrived", self.ARRIVED).withColumn("content", digest).distinct().select("content", backwards("created_at"), F.col("created_at").alias("answered_at"))
        answered = as_of_join(due.select("*", backwards("submitted_at")), arrived, "content", "backwards", "answered_at")
        in_time = F.coalesce(F.col("answered_at") <= F.col("submitted_at") + limit, F.lit(False))
        return answered.where(~in_time).select("submission_id", "submitted_at", "team", "year")
