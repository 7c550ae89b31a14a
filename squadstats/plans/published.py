"""Published versions of the serving view.

Each version is written whole into a folder of its own; then a small record names the folder and
the last message that the version counts in each partition of the topic.  Readers take the newest record, so they see a
complete version with the right offsets, and those who read an earlier one finish undisturbed.
The location is the caller's: under a lasting path, a later application finds the view there.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..measures import MERGED_COLUMNS
from ..operators import merge
from ..streaming.offsets import STORED_PLACE, Place, by_partition, is_after, with_partition

RECORD = f"version long, folder string, applied {STORED_PLACE}"
_TYPES = {"team_year": "string", "club": "string", "game_version": "string", "year": "int"}
SERVING = ", ".join(f"{c} {_TYPES.get(c, 'bigint')}" for c in MERGED_COLUMNS)


class PublishedView:
    """The serving view at ``root``: totals per club and year, up to a place in the topic."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[str, dict[int, int]] | None:
        try:
            records = self.spark.read.schema(RECORD).json(f"{self.root}/records")
        except AnalysisException:
            return None
        row = records.orderBy(F.desc("version")).first()
        return None if row is None else (row["folder"], dict(map(tuple, row["applied"])))

    def publish(self, serving: DataFrame, applied: Place) -> DataFrame:
        """Write ``serving`` sorted by club and year as the newest version and return it.

        ``applied`` is the offset of the last message that it counts, or has one for each
        partition of the topic; with None it counts none.
        """
        folder = f"{self.root}/version-{uuid.uuid4().hex}"
        serving.orderBy("club", "year").write.parquet(folder)
        return self.adopt(folder, applied)

    def adopt(self, folder: str, applied: Place) -> DataFrame:
        """Make a serving table already written to ``folder`` the newest version and return it."""
        version = time.time_ns()
        record = self.spark.createDataFrame([(version, folder, list(by_partition(applied).items()))], RECORD)
        record.coalesce(1).write.json(f"{self.root}/records/v={version}")
        return self.spark.read.parquet(folder)

    def rows(self) -> DataFrame | None:
        """The newest version, or None before the first."""
        latest = self._latest()
        return None if latest is None else self.spark.read.parquet(latest[0])

    def folder(self) -> str | None:
        """Where the newest version lies, or None before the first."""
        latest = self._latest()
        return None if latest is None else latest[0]

    def applied_offset(self, partition: int = 0) -> int | None:
        """The last message of a partition that the newest version counts, or None."""
        latest = self._latest()
        return None if latest is None else latest[1].get(partition)

    def serve(self, increments: DataFrame, club: str | None = None) -> DataFrame:
        """The newest version and the ``increments`` (with msg_offset) of later messages, merged.
        Before the first version these are all there is.  With a ``club``, only its rows, and of the
        view only the files that can hold them are read.
        """
        folder, applied = self._latest() or (None, {})
        view = self.spark.read.parquet(folder) if folder else self.spark.createDataFrame([], SERVING)
        later = with_partition(increments).filter(is_after(applied))
        if club is not None:
            view, later = (df.where(F.col("club") == F.lit(club)) for df in (view, later))
        return merge.merge_totals(view, later)

    def absorb(self, increments: DataFrame, through: Place) -> DataFrame:
        """Publish a version that also counts the messages after the newest version's up to
        ``through``, and return it.  With no such messages the newest version stays.
        """
        latest = self._latest()
        applied = latest[1] if latest else {}
        ahead = {p: offset for p, offset in by_partition(through).items() if p not in applied or offset > applied[p]}
        if latest and not ahead:
            return self.rows()
        return self.publish(self.serve(with_partition(increments).filter(~is_after(ahead))), applied | ahead)
