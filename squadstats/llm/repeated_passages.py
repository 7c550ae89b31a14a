"""Removing passages that an earlier document already holds.

A passage is a run of words; two documents share one where they have the same window of
``window`` words.  Windows travel as 64-bit hashes and meet by hash, so every document is
compared with all others in one exchange whose size is in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .key_exchange import KEY_BYTES, NO_ID, PACKED, document_ids, exchange, from_bytes, grouped, packed, packed_batch, received, to_bytes
from .text_columns import add_columns, free_name, text_bytes
from .word_hashes import WordHasher, mix, ngrams, owners

WINDOW = 13


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text and any others) with each word removed that lies in a window of
    words which a document with a smaller doc_id has too.

    ``text`` becomes the words kept, joined by one space; ``n_words`` and ``n_removed`` are
    added, and replace input columns of those names.  Windows are judged on the input texts.
    A null text has no words and becomes empty.  Rows with the same doc_id don't affect each
    other.  A document without a doc_id keeps all its words and affects none.
    """
    found = repeated_windows(docs, window)
    owner, hashes = (free_name(docs, name) for name in found.columns)
    joined = docs.join(found.toDF(owner, hashes), F.col("doc_id") == F.col(owner), "left")

    def start():
        hasher = WordHasher()

        def keep(part: pa.RecordBatch) -> list[pa.Array]:
            data, bounds = text_bytes(part.column("text"))
            words, starts = hasher(data, bounds)
            windows = ngrams(words, window)
            texts, removed = [], np.zeros(len(part), np.int64)
            for row, repeated in enumerate(part.column(hashes).to_pylist()):
                own = data[bounds[row] : bounds[row + 1]].tobytes().split()
                if repeated:
                    own_windows = from_bytes(to_bytes(windows[starts[row] : starts[row + 1] - window + 1]))
                    at = np.flatnonzero(np.isin(own_windows, from_bytes(repeated)))
                    changes = np.zeros(len(own) + 1, np.int64)
                    changes[at] += 1
                    changes[at + window] -= 1
                    kept = np.cumsum(changes)[:-1] == 0
                    removed[row] = len(own) - np.count_nonzero(kept)
                    own = compress(own, kept)
                texts.append(b" ".join(own))
            return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(starts)), pa.array(removed)]

        return keep

    result = add_columns(joined, "text string, n_words long, n_removed long", start)
    own = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    return result.select(*own, "n_words", "n_removed")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(repeated_in, repeated_windows): the hashes of a document's windows that a document with a smaller id has too.

    A slice sends a window only for the smallest id it has seen with it; for its other
    documents the window is settled, and goes where the document's other findings go.  So a window
    that is in a third of all documents reaches its own task once for each slice, not once for each
    document.  What is found there goes back packed, by document.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def start():
        hasher = WordHasher()

        def send(part: pa.RecordBatch, parts: int) -> Iterator[tuple]:
            ids = document_ids(part)
            words, starts = hasher(*text_bytes(part.column("text")))
            windows, rows = ngrams(words, window), owners(starts)
            whole = rows[: len(windows)] == rows[window - 1 :]
            whole &= ids[rows[: len(windows)]] != NO_ID
            windows, rows = windows[whole], rows[: len(windows)][whole]
            places, own, smallest = grouped(windows, ids[rows])
            open_ = np.ones(len(windows), bool)
            open_[places] = own == smallest
            yield from packed(windows[open_], rows[open_], ids, parts)
            yield from packed(windows[~open_], rows[~open_], ids, parts, settled=True, spread=mix(ids.view(np.uint64))[rows[~open_]])

        return send

    def reply(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        present, rows = np.unique(ids, return_inverse=True)
        order = np.argsort(rows, kind="stable")
        return packed_batch(packed(keys[order], rows[order], present, parts, spread=mix(present.view(np.uint64))[rows[order]]))

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = {True: [], False: []}, {True: [], False: []}
        for settled, k, i, counts in received(batches):
            keys[settled].append(k)
            ids[settled].append(np.repeat(i, counts))
        for settled in [s for s in keys if keys[s]]:
            k, i = np.concatenate(keys.pop(settled)), np.concatenate(ids.pop(settled))
            if not settled:
                places, own, smallest = grouped(k, i)
                k, i = k[places[own > smallest]], own[own > smallest]
            yield reply(k, i)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(k, np.repeat(i, counts)) for _, k, i, counts in received(batches)]
        if rows:
            yield by_document(*map(np.concatenate, zip(*rows)))

    found = exchange(docs, start, receive, PACKED)
    return found.repartitionById(parts, "part").mapInArrow(gather, "repeated_in long, repeated_windows binary")


def by_document(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """A row for each id, with its keys as bytes."""
    order = np.argsort(ids, kind="stable")
    present, firsts = np.unique(ids[order], return_index=True)
    offsets = np.append(firsts, len(keys)).astype(np.int32) * np.int32(KEY_BYTES)
    data = pa.py_buffer(to_bytes(keys[order]))
    windows = pa.Array.from_buffers(pa.binary(), len(present), [None, pa.py_buffer(offsets), data])
    return pa.RecordBatch.from_arrays([pa.array(present), windows], names=["repeated_in", "repeated_windows"])
