"""Removing test items from training documents.

The items' words form one generalised suffix automaton.  A document's words stream through it,
and after each word the automaton knows the longest run of words, ending there, that is in any
item.  Where that run is as long as a window, the document holds a passage of an item.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.outputs import checkpoint
from .text_columns import add_columns, free_name, share, text_bytes, unwrapped, wrapped

WINDOW = 10
#: Words of items in one automaton (some hundred bytes a word); more items are taken in turn.
AUTOMATON_WORDS = 300_000
#: A document of which this share lies in test items is removed as a whole.
MOST_COVERED = 0.5

#: Lower case for A-Z; blanks for ASCII characters other than letters and digits.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class ItemAutomaton:
    """Suffix automaton of several word sequences, by state: ``after`` (next state by word),
    ``link`` (state of the longest suffix that occurs elsewhere too) and ``length`` (longest run).
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.window = window
        self.words: dict[bytes, int] = {}
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = []
        for item, text in items:
            sequence = [self.words.setdefault(w, len(self.words) + 1) for w in text.translate(FOLDED).split()]
            if sequence:
                sequences.append((item, sequence))
                state = 0
                for word in sequence:
                    state = self._extend(state, word)
        self.shortest = min([window, *(len(s) for _, s in sequences)])
        #: By state, items with a window that ends there, and the words the window has.
        self.found: dict[int, dict[int, set[str]]] = {}
        for item, sequence in sequences:
            size = min(window, len(sequence))
            for state, length in self.runs(sequence):
                if length >= size:
                    self.found.setdefault(self._suffix(state, size), {}).setdefault(size, set()).add(item)
        self.nearest = self._nearest()

    def _extend(self, last: int, word: int) -> int:
        """The state of ``last``'s longest run followed by ``word``, made if there is none."""
        known = self.after[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.after[at]:
            self.after[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.after[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _state(self, length: int, after: dict[int, int], link: int = 0) -> int:
        self.after.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Part the shorter runs of ``known``, which also occur elsewhere, from its longer ones."""
        new = self._state(self.length[at] + 1, dict(self.after[known]), self.link[known])
        self.link[known] = new
        while at >= 0 and self.after[at].get(word) == known:
            self.after[at][word] = new
            at = self.link[at]
        return new

    def runs(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest run ending there."""
        after, link, lengths = self.after, self.link, self.length
        state = length = 0
        for word in sequence:
            while state and word not in after[state]:
                state = link[state]
                length = lengths[state]
            state = after[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def _suffix(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _nearest(self) -> list[int]:
        """For each state, itself or the first state up its links that ends a window; 0 if none."""
        nearest = [0] * len(self.length)
        for state in sorted(range(1, len(nearest)), key=self.length.__getitem__):
            nearest[state] = state if state in self.found else nearest[self.link[state]]
        return nearest

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of each window that occurs in ``sequence``."""
        for end, (state, length) in enumerate(self.runs(sequence), 1):
            at = self.nearest[state]
            while at:
                for size, items in self.found[at].items():
                    if size <= length:
                        yield end - size, end, items
                at = self.nearest[self.link[at]]


def item_blocks(items: DataFrame, most_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items (item_id, text) in blocks of about ``most_words`` words, at least one; the driver holds one at a time."""
    block, words, blocks = [], 0, 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        block.append((item, text.encode()))
        words += text.count(" ") + 1
        if words >= most_words:
            yield block
            block, words, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``docs`` (text and any others) with the passages it shares with ``items`` (item_id, text).

    Words are runs of letters and digits, A-Z in lower case; any character beyond ASCII counts
    as a letter.  A window is ``window`` consecutive words of an item, or all of a shorter item.
    Added, replacing input columns of those names: ``n_words``; ``hits``, the first word and end
    of each longest run of words in windows; ``hit_items``, the ids of the items, sorted.  Null
    texts have no words; items without an id or words are never found.
    """
    own = [c for c in docs.columns if c.lower() not in ("n_words", "hits", "hit_items")]
    earlier = free_name(docs, "earlier_hits"), free_name(docs, "earlier_items")
    found = docs.select(*own, F.array().cast("array<int>").alias(earlier[0]), F.array().cast("array<string>").alias(earlier[1]))
    first = True
    for block in item_blocks(items, automaton_words):
        if not first:  # so that only one automaton at a time is in memory
            found = checkpoint(found.select(*own, F.col("hits").alias(earlier[0]), F.col("hit_items").alias(earlier[1])))
        first = False
        found = add_columns(found, "n_words long, hits array<int>, hit_items array<string>", finder(share(docs, ItemAutomaton(block, window)), earlier))
    return found.select(*own, "n_words", "hits", "hit_items")


def finder(shared: Callable[[], ItemAutomaton], columns: tuple[str, str]):
    """What ``find_items`` adds, joined with the hits and items in ``columns``."""

    def start():
        automaton = shared()
        words, shortest = automaton.words, automaton.shortest

        def find(part: pa.RecordBatch) -> list[pa.Array]:
            data, bounds = text_bytes(part.column("text"))
            counts, hits, items = [], [], []
            earlier = zip(*(part.column(name).to_pylist() for name in columns))
            for first, last, (spans, ids) in zip(bounds[:-1].tolist(), bounds[1:].tolist(), earlier):
                own = data[first:last].tobytes().translate(FOLDED).split()
                counts.append(len(own))
                codes = np.fromiter(map(words.get, own, repeat(0)), np.int32, len(own))
                spans, ids = list(zip(spans[::2], spans[1::2])), set(ids)
                # Only runs of words that the items have, and long enough, can hold a window.
                gaps = np.concatenate(([-1], np.flatnonzero(codes == 0), [len(own)]))
                for gap in np.flatnonzero(np.diff(gaps) > shortest).tolist():
                    offset = int(gaps[gap]) + 1
                    for begin, end, found in automaton.matches(codes[offset : gaps[gap + 1]].tolist()):
                        spans.append((begin + offset, end + offset))
                        ids |= found
                hits.append([x for span in joined(spans) for x in span])
                items.append(sorted(ids))
            return [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

        return find

    return start


def joined(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans that touch or overlap, as one."""
    whole: list[list[int]] = []
    for first, end in sorted(spans):
        if whole and first <= whole[-1][1]:
            whole[-1][1] = max(end, whole[-1][1])
        else:
            whole.append([first, end])
    return whole


def hit_words(hits: str = "hits"):
    """Number of words in the spans of column ``hits``."""
    return F.aggregate(
        F.transform(hits, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda total, x: total + x
    )


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, most_covered: float = MOST_COVERED) -> DataFrame:
    """``docs`` without the passages of ``items``: each is cut out of ``text``, from its first
    word to the end of its last.  A document with more than ``most_covered`` of its words in such passages goes.
    """
    found = find_items(wrapped(docs), items, window)
    kept = found.where(hit_words() <= F.col("n_words") * most_covered)

    def start():
        def cut(part: pa.RecordBatch) -> list[pa.Array]:
            texts = part.column("text").to_pylist()
            for row, hits in enumerate(part.column("hits").to_pylist()):
                if hits:
                    words = [m.span() for m in WORD.finditer(texts[row])]
                    ends = [0, *(p for first, end in zip(hits[::2], hits[1::2]) for p in (words[first][0], words[end - 1][1])), None]
                    texts[row] = "".join(texts[row][a:b] for a, b in zip(ends[::2], ends[1::2]))
            return [pa.array(texts, pa.string())]

        return cut

    return unwrapped(add_columns(kept, "text string", start), docs)
