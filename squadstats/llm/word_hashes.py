"""Words and word n-grams of many texts as 64-bit hashes, computed in numpy.

A word's hash is a polynomial over random values of its bytes, taken from running sums, so
the cost per byte is a few array operations however long a word or text is.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits; equal only for equal values."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


class WordHasher:
    """Hashes of the words between white space, with A-Z in lower case if ``fold``."""

    def __init__(self, fold: bool = False) -> None:
        self.values = BYTE_VALUES[LOWER_CASE] if fold else BYTE_VALUES
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the index of each text's first word (and the end)."""
        hashes, starts = [], []
        first = 0
        while first < len(data):
            last = self._cut(data, first)
            inside = bounds[np.searchsorted(bounds, first) : np.searchsorted(bounds, last)]
            block_hashes, block_starts = self._block(data[first:last], inside - first)
            hashes.append(block_hashes)
            starts.append(block_starts + first)
            first = last
        if not hashes:
            return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)

    def _cut(self, data: np.ndarray, first: int) -> int:
        """End of a block that starts at ``first``: behind white space, so that no word is cut."""
        last = first + BLOCK_BYTES
        if last >= len(data):
            return len(data)
        spaces = np.flatnonzero(WHITE_SPACE[data[first:last]])
        if len(spaces):
            return first + int(spaces[-1]) + 1
        while last < len(data) and not WHITE_SPACE[data[last]]:
            last += 1
        return last

    def _block(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.up):
            count = max(len(data), 2 * len(self.up))
            self.up, self.down = powers(BASE, count), powers(INVERSE, count)
        # A word starts behind white space or with its text, and ends before either.
        word = np.append(~WHITE_SPACE[data], False)
        edge = np.ones(len(data) + 1, bool)
        edge[1:] = ~word[:-1]
        edge[text_starts] = True
        starts = np.flatnonzero(word & edge)
        ends = np.flatnonzero(word[:-1] & (edge[1:] | ~word[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64)), starts


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by the index of its first word, across texts."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    count = len(words) - size + 1
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(BASE) + words[k : k + count]
    return mix(hashes)


def owners(starts: np.ndarray) -> np.ndarray:
    """For each item, the index of the text it is from; ``starts`` holds each text's first item."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
