"""Computing columns from text in Arrow batches.

Rows stay where Spark has put them; a batch is cut into slices of bounded text size, so a
task needs memory for one slice (or one text, if that is longer), not for its partition.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

Compute = Callable[[pa.RecordBatch], list[pa.Array]]


def share(df: DataFrame, value: Any) -> Callable[[], Any]:
    """Broadcast ``value`` with its class; the function returned gives it to a task."""
    sent = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as make it a name that ``df`` lacks."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def wrapped(docs: DataFrame) -> DataFrame:
    """``docs`` as two columns, its ``text`` and all of each ``row``, beside which columns of any name can be added."""
    return docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))


def unwrapped(df: DataFrame, docs: DataFrame) -> DataFrame:
    """``df`` with the columns of ``docs`` that it was ``wrapped`` from, and its present ``text``."""
    return df.select(*[F.col("text").alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offset at which each text starts (and the last ends).
    A null counts as an empty text.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``limit`` bytes of text; a longer text is a slice of its own."""
    _, bounds = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def add_columns(df: DataFrame, added: str, start: Callable[[], Compute], text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed slice by slice.

    ``start`` runs once in each task and returns the function that computes the columns of a
    slice.  A column of ``df`` with an added name is replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, text, limit):
                columns = [part.column(f.name) for f in kept] + compute(part)
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + new.names)

    return df.mapInArrow(run, StructType(kept + new.fields))
