"""Counting tokens by greedy longest match, without building the tokens.

A word's tokens are found left to right, each the longest that the vocabulary has.  The
vocabulary is a trie whose failure links say where matching goes on when no longer token fits,
and how many tokens are complete by then.  So each byte of a word is read once.
"""

from __future__ import annotations

import base64
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame

from .text_columns import add_columns, text_bytes

#: A word with the blank before it, or a run of other white space.
PIECE = re.compile(rb" ?[^\x09-\x0D ]+|[\x09-\x0D ]")
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 400_000


class GreedyCounter(dict):
    """Number of tokens by word.  The vocabulary must have each single byte, so any word has tokens."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.after: list[dict[int, int]] = [{}]
        self.fail, self.popped = [0], [0]
        complete = {0: False}
        for token in tokens:
            state = 0
            for byte in token:
                if byte not in self.after[state]:
                    self.after[state][byte] = len(self.after)
                    self.after.append({})
                    self.fail.append(-1)
                    self.popped.append(0)
                state = self.after[state][byte]
            complete[state] = True
        if len(self.after[0]) < 256 or not all(complete.get(s) for s in self.after[0].values()):
            raise ValueError("the vocabulary lacks single bytes")
        waiting = deque([0])
        while waiting:
            above = waiting.popleft()
            for byte, state in self.after[above].items():
                waiting.append(state)
                if complete.get(state):
                    # The token ends here; matching goes on from the root.
                    self.fail[state], self.popped[state] = 0, 1
                    continue
                # The longest token on the way here is complete; its rest is matched anew.
                at, popped = self.fail[above], self.popped[above]
                while byte not in self.after[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                self.fail[state], self.popped[state] = self.after[at][byte], popped

    def __missing__(self, word: bytes) -> int:
        after, fail, popped = self.after, self.fail, self.popped
        state = count = 0
        for byte in word:
            while byte not in after[state]:
                count += popped[state]
                state = fail[state]
            state = after[state][byte]
        while state:
            count += popped[state]
            state = fail[state]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count
        return count


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file: on each line a token in base 64, a blank and its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` (text and any others) with ``n_tokens``, the tokens of its text by greedy longest
    match, and ``n_bytes``; both replace input columns of those names.

    ``vocabulary`` is the path of a rank file that the driver reads.  Tokens don't cross
    words; the blank before a word belongs to it.  Null and empty texts have none.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def start():
        counter = GreedyCounter(tokens.value)

        def count(part: pa.RecordBatch) -> list[pa.Array]:
            data, bounds = text_bytes(part.column("text"))
            spans = zip(bounds[:-1].tolist(), bounds[1:].tolist())
            counts = [sum(map(counter.__getitem__, PIECE.findall(data[a:b].tobytes()))) for a, b in spans]
            return [pa.array(counts, pa.int64()), pa.array(bounds[1:] - bounds[:-1])]

        return count

    return add_columns(docs, "n_tokens long, n_bytes long", start)
