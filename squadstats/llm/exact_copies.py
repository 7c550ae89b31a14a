"""Marking exact copies of texts.

Each partition counts the fingerprints of its texts in a counting quotient filter.  The filters
merge by sorting remainders, range by range, and lose nothing.  Only texts whose fingerprint
counts more than one are compared byte by byte, so a text that nobody repeats is never moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.partitioning import bounded_broadcast
from .text_columns import free_name

#: A fingerprint has 48 bits: the upper 16 are its quotient, the others its remainder.
REMAINDER_BITS = np.uint64(32)
QUOTIENTS = 1 << 16
FILTER = "range int, quotient int, occupied binary, run_ends binary, remainders binary, repeated binary, counts binary"
FILTER_TYPES = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
FILTER_NAMES = [field.split()[0] for field in FILTER.split(", ")]


def fingerprint(text: str):
    return F.shiftrightunsigned(F.xxhash64(text), 16)


def merged(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints, ascending, with the sum of each one's counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    firsts = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[: len(fingerprints)])
    return fingerprints[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts


def filter_rows(fingerprints: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[tuple]:
    """The filter of ``fingerprints`` (ascending), in a row for each range of quotients that it has.

    A quotient is not stored with its remainders: one bit for each quotient says whether it has a
    run of remainders, and one bit for each remainder whether it ends its run.
    """
    quotients = (fingerprints >> REMAINDER_BITS).astype(np.int64)
    owner = quotients * ranges // QUOTIENTS
    firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)]).tolist()
    for first, last in zip(firsts, [*firsts[1:], len(owner)]):
        own, many = quotients[first:last], counts[first:last] > 1
        occupied = np.zeros(own[-1] - own[0] + 1, bool)
        occupied[own - own[0]] = True
        ends = np.append(own[1:] != own[:-1], True)
        remainders = fingerprints[first:last].astype(np.uint32)
        arrays = np.packbits(occupied), np.packbits(ends), remainders, np.packbits(many), counts[first:last][many]
        yield int(owner[first]), int(own[0]), *(a.tobytes() for a in arrays)


def read_filter(quotient: int, occupied: bytes, run_ends: bytes, remainders: bytes, repeated: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts of one row of ``filter_rows``."""
    low = np.frombuffer(remainders, np.uint32).astype(np.uint64)
    bits = lambda data, count=None: np.unpackbits(np.frombuffer(data, np.uint8), count=count)
    ends = bits(run_ends, len(low)).astype(np.int64)
    quotients = np.flatnonzero(bits(occupied))[np.cumsum(ends) - ends] + quotient
    all_counts = np.ones(len(low), np.int64)
    all_counts[bits(repeated, len(low)).astype(bool)] = np.frombuffer(counts, np.int64)
    return quotients.astype(np.uint64) << REMAINDER_BITS | low, all_counts


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """(fingerprint, n): those of the one column of ``fingerprints`` that occur more than once.

    A task holds 16 bytes for each text of its partition, or for each distinct text of its range.
    There are as many ranges as the session has partitions for shuffles.
    """
    ranges = min(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")), QUOTIENTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.empty(0, np.uint64), *(batch.column(0).to_numpy().view(np.uint64) for batch in batches)]
        found = np.concatenate(found)
        rows = list(filter_rows(*merged(found, np.ones(len(found), np.int64)), ranges))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FILTER_TYPES)], names=FILTER_NAMES)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [read_filter(*row.values()) for batch in batches for row in batch.drop_columns(["range"]).to_pylist()]
        if filters:
            found, counts = merged(*map(np.concatenate, zip(*filters)))
            many = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(counts[many])], names=["fingerprint", "n"])

    return fingerprints.mapInArrow(count, FILTER).repartitionById(ranges, "range").mapInArrow(merge, "fingerprint long, n long")


def mark_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``text_sha256``, ``keep_id`` (the largest doc_id
    that has the same text), ``group_size`` (rows with that text) and ``kept`` (whether the row has
    that doc_id); all four replace input columns of those names.

    A null text equals an empty one.  Rows are told apart by doc_id alone: copies that share the
    largest doc_id are all kept, and so are copies none of which has one.
    """
    own = [c for c in docs.columns if c.lower() not in ("text_sha256", "keep_id", "group_size", "kept")]
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("fingerprint", fingerprint("text"))
    suspects = texts.join(bounded_broadcast(repeated_fingerprints(texts.select("fingerprint")).select("fingerprint")), "fingerprint", "left_semi")
    # Equal fingerprints need not mean equal texts, so these are grouped by the texts themselves.
    same = suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    digest = free_name(docs, "digest")
    groups = bounded_broadcast(same.select(F.sha2("text", 256).alias(digest), "keep_id", "group_size"))
    marked = docs.select(*own, F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("text_sha256"))
    joined = marked.join(groups, F.col("text_sha256") == F.col(digest), "left")
    keep_id = F.when(F.col(digest).isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        *own, "text_sha256", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"))
