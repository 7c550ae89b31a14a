"""Bringing equal keys of different documents together.

Tasks send their keys packed: one row for each slice and receiving partition, holding the
keys and the documents they belong to.  A row per key would cost many times the key itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_columns import slices

PACKED = "part int, settled boolean, keys binary, ids binary, counts binary"
TYPES = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
NAMES = ["part", "settled", "keys", "ids", "counts"]
#: Keys travel without their highest byte.  Most of it shows in the partition they go to.
KEY_BYTES = 7
NO_ID = np.iinfo(np.int64).min  # stands for a null id while packed


def exchange(
    docs: DataFrame,
    send: Callable[[], Callable[[pa.RecordBatch, int], Iterator[tuple]]],
    receive: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``send`` to slices of documents (doc_id, text) and ``receive`` to each partition
    of what was sent.  There are as many partitions as the session has for shuffles; raise
    ``spark.sql.shuffle.partitions`` with the input, so that one partition's keys fit a task.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = send()
        for batch in batches:
            for part in slices(batch, "text"):
                yield packed_batch(compute(part, parts))

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, PACKED).repartitionById(parts, "part").mapInArrow(receive, schema)


def to_bytes(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    """The keys, with 0 for their highest byte."""
    keys = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    return keys.view(np.uint64).ravel()


def packed_batch(rows: Iterator[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], names=NAMES)


def document_ids(docs: pa.RecordBatch) -> np.ndarray:
    return docs.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)


def packed(
    keys: np.ndarray, rows: np.ndarray, ids: np.ndarray, parts: int, settled: bool = False, spread: np.ndarray | None = None
) -> Iterator[tuple]:
    """A row for each receiving partition, which follows from the high bits of the keys, or of
    ``spread``.  ``rows`` (ascending) gives each key's document as an index into ``ids``.
    """
    part = (((keys if spread is None else spread) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint32)
    if parts <= 1 << 16:
        part = part.astype(np.uint16)  # which numpy sorts by radix
    order = np.argsort(part, kind="stable")
    keys, rows = keys[order], rows[order]
    present, firsts = np.unique(part[order], return_index=True)
    for target, first, last in zip(present.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(keys)]):
        changes = np.flatnonzero(np.diff(rows[first:last], prepend=-1))
        counts = np.diff(changes, append=last - first).astype(np.uint32)
        yield target, settled, to_bytes(keys[first:last]), ids[rows[first:last][changes]].tobytes(), counts.tobytes()


def received(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """The packed rows as arrays: settled, keys, ids, counts."""
    for batch in batches:
        for settled, keys, ids, counts in zip(*(batch.column(name).to_pylist() for name in NAMES[1:])):
            yield settled, from_bytes(keys), np.frombuffer(ids, np.int64), np.frombuffer(counts, np.uint32)


def grouped(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each occurrence of a key that several have: its place, its id and the smallest id with that key."""
    order = np.argsort(keys)
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    shared = (np.append(same, False) | np.append(False, same))[: len(keys)]
    order, keys = order[shared], keys[shared]
    if not len(order):
        return order, ids[:0], ids[:0]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    smallest = np.minimum.reduceat(ids[order], firsts)
    return order, ids[order], np.repeat(smallest, np.diff(firsts, append=len(order)))
