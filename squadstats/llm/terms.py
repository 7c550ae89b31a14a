"""Splitting texts into terms, exactly and without a Python object for each term."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from .text_columns import text_bytes
from .word_hashes import LOWER_CASE


def term_bytes(digits: bool) -> np.ndarray:
    """What each byte becomes: letters, and ``digits`` if wanted, are kept with A-Z in lower case;
    so are all characters beyond ASCII.  Every other byte parts terms and becomes 0.
    """
    kept = np.zeros(256, bool)
    kept[128:] = True
    kept[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
    kept[ord("0") : ord("9") + 1] = digits
    return np.where(kept, LOWER_CASE, 0).astype(np.uint8)


def split_terms(texts: pa.Array, becomes: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of all texts, and for each occurrence in order its place among them and
    the index of its text.
    """
    data, bounds = text_bytes(texts)
    data = becomes[data]
    inside = data != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]  # a term ends with its text
    starts = np.flatnonzero(first)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    values = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), values).dictionary_encode()
    rows = np.searchsorted(bounds, starts, "right") - 1
    return coded.dictionary.cast(pa.large_string()), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), rows


def tallied(codes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct codes (below ``width``), ascending by row and code: rows, codes, counts."""
    pairs, counts = np.unique(rows * width + codes, return_counts=True)
    return pairs // max(width, 1), pairs % max(width, 1), counts
