"""Taking players that were sent more than once back out of the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.keys import team_year
from ..measures import EVENT_FLAGS, EVENT_MEASURES
from ..operators import events as E
from .batches import keep_batches, kept_batches

CONTENT = ("club", "year", *EVENT_FLAGS, *EVENT_MEASURES)
COUNTED = ", ".join(["club string", "year int", *[f"{f} boolean" for f in EVENT_FLAGS], *[f"{m} long" for m in EVENT_MEASURES], "sent long"])


class ResentPlayers:
    """Corrections for players that reached the topic several times, without replaying it.

    Spark's state store counts how often each player was sent.  Where a micro-batch finds one sent
    again, it keeps the new count; the highest count of a player is therefore the latest, in any
    order of reading.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def start(self, messages: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start counting a stream of topic messages, from its earliest."""
        sent = E.valid_events(E.decode_messages(messages)).groupBy(*CONTENT).agg(F.count("*").alias("sent"))
        return keep_batches(sent, self.folder, lambda batch: batch.where("sent > 1"), "update", trigger)

    def increments(self) -> DataFrame:
        """Negative increments per club and year, to be merged with those of the messages: with them,
        every player counts once.
        """
        latest = kept_batches(self.spark, self.folder, COUNTED).groupBy(*CONTENT).agg(F.max("sent").alias("sent"))
        deltas = E.event_deltas(latest.withColumn("msg_offset", F.lit(None).cast("long")), ("sent",))
        counters = [c for c in E.DELTA_COLUMNS if c not in ("msg_offset", "club", "year")]
        repeated = deltas.select("club", "year", *[(F.col(c).cast("decimal(20,0)") * (1 - F.col("sent"))).alias(c) for c in counters])
        return E.summed_deltas(repeated)

    def corrections(self) -> DataFrame:
        """The increments as whole numbers, keyed like the serving rows."""
        return E.stream_totals(self.increments())
