"""Sampled segmentations of text into the pieces of a SentencePiece model, and back.

All ways to cut a word into pieces form a lattice.  A forward pass sums the probability of
reaching each byte; going backward from the word's end, each piece is then drawn in proportion
to the probability that reaches it.  Draws depend on the row's key, the word's place and the
piece's place alone, so a row gets the same pieces in any partition and on any rerun.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .text_columns import add_columns, free_name, text_bytes
from .word_hashes import mix

#: No piece crosses the start of a blank that follows another character, or a line end.  Text without
#: blanks is cut between characters after a thousand bytes, which bounds the steps over a lattice.
WORD = re.compile(rb" {0,16}[^ \n]{1,1024}(?![\x80-\xBF])| {1,64}|[^ ]")
BLANK = "▁"
#: Text whose lattices are in memory at once; they take about a hundred times as much.
SLICE_BYTES = 1 << 19


class PieceLattices:
    """Samples segmentations of words.

    The lattices of all words are worked on together.  A node stands behind a byte of a word; the
    words are ordered by length, so the nodes behind the p-th bytes lie side by side.
    """

    def __init__(self, model: bytes, sharpness: float) -> None:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        self.pieces: dict[bytes, int] = {}
        single: dict[bytes, int] = {}
        for piece in range(pieces.get_piece_size()):
            if pieces.is_byte(piece):
                single[bytes([int(pieces.id_to_piece(piece)[1:-1], 16)])] = piece
            elif not (pieces.is_control(piece) or pieces.is_unknown(piece) or pieces.is_unused(piece)):
                self.pieces[pieces.id_to_piece(piece).replace(BLANK, " ").encode()] = piece
        if len(single) < 256:
            raise ValueError("the model has no pieces for single bytes, so text can't be restored")
        # Zipf's law, from a piece's rank among the model's pieces; single bytes come last.
        self.weights = np.zeros(pieces.get_piece_size() + 1)
        self.weights[list(self.pieces.values())] = np.arange(1, len(self.pieces) + 1) ** -sharpness
        self.weights[[p for byte, p in single.items() if byte not in self.pieces]] = (len(self.pieces) + 1) ** -sharpness
        self.none = pieces.get_piece_size()  # stands for no piece, and weighs nothing
        self.longest = max(map(len, self.pieces))
        self._build_trie(single | self.pieces)

    def _build_trie(self, pieces: dict[bytes, int]) -> None:
        """Transitions as sorted keys (256 * state + byte), their next states, and each state's piece."""
        states, after = {b"": 0}, {}
        for piece in pieces:
            for size in range(1, len(piece) + 1):
                state = states.setdefault(piece[:size], len(states))
                after[states[piece[: size - 1]] * 256 + piece[size - 1]] = state
        self.keys = np.array(sorted(after))
        self.next = np.array([after[k] for k in self.keys.tolist()])
        self.state_piece = np.full(len(states), self.none, np.min_scalar_type(self.none))
        for piece, number in pieces.items():
            self.state_piece[states[piece]] = number

    def sample(self, words: list[bytes], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words in order, and how many each word has."""
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        kinds: dict[bytes, int] = {}
        kind = np.array([kinds.setdefault(word, len(kinds)) for word in words])
        lengths = np.array([len(word) for word in kinds])
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        data = np.frombuffer(b"".join(kinds), np.uint8)
        # Node (p, r) stands behind the first p bytes of the word with rank r, at level[p] + r.
        begins, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "right")
        level = np.cumsum(alive) - alive
        byte = np.concatenate([np.zeros(alive[0], np.uint8)] + [data[begins[:n] + p] for p, n in enumerate(alive[1:])])
        found = self._find_pieces(byte, alive, level, lengths)
        reached, scale = self._forward(found, alive, level)
        return self._backward(found, reached, scale, level, rank[kind], lengths, seeds)

    def _find_pieces(self, byte: np.ndarray, alive: np.ndarray, level: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """By size and node: the piece of that many bytes that ends at the node."""
        found = np.full((self.longest + 1, len(byte)), self.none, self.state_piece.dtype)
        place = np.repeat(np.arange(len(alive)), alive)
        rank = np.arange(len(byte)) - level[place]
        open_ = np.flatnonzero(place < lengths[rank])
        place, rank, state = place[open_], rank[open_], np.zeros(len(open_), np.int64)
        for size in range(1, self.longest + 1):
            inside = place + size <= lengths[rank]
            place, rank, state = place[inside], rank[inside], state[inside]
            if not len(place):
                break
            node = level[place + size] + rank
            key = state * 256 + byte[node]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            place, rank, state = place[known], rank[known], self.next[at[known]]
            found[size, node[known]] = self.state_piece[state]
        return found

    def _forward(self, found: np.ndarray, alive: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each node, the sum over all ways to it of their pieces' weights, multiplied, and the
        power of two by which it is scaled up.  So long words stay within a double's range.
        """
        reached, scale = np.zeros(found.shape[1]), np.zeros(found.shape[1], np.int32)
        reached[: alive[0]] = 1
        for place in range(1, len(alive)):
            own = slice(level[place], level[place] + alive[place])
            for size in range(1, min(place, self.longest) + 1):
                before = level[place - size]
                reached[own] += reached[before : before + alive[place]] * self.weights[found[size, own]]
            if place > self.longest:
                scale[own] = scale[level[place - 1] : level[place - 1] + alive[place]]
            if place % self.longest == 0:  # all nodes that a later piece can start from get the same scale
                up = -np.frexp(reached[own])[1]
                for before in level[place - self.longest + 1 : place + 1]:
                    near = slice(before, before + alive[place])
                    reached[near] = np.ldexp(reached[near], up)
                    scale[near] += up
        return reached, scale

    def _backward(self, found, reached, scale, level, rank, lengths, seeds) -> tuple[np.ndarray, np.ndarray]:
        """Draw each word's pieces from its end to its start."""
        place, word = lengths[rank], np.arange(len(rank))
        counts, steps, scaled = np.zeros(len(rank), np.int64), [], scale.any()
        while len(word):
            node = level[place] + rank[word]
            left = (mix(seeds[word] + np.uint64(len(steps))) >> np.uint64(32)) * 2.0**-32 * reached[node]
            drawn = np.zeros(len(word), np.int64)
            open_ = np.arange(len(word))
            for size in range(1, self.longest + 1):
                open_ = open_[place[open_] >= size]
                before = level[place[open_] - size] + rank[word[open_]]
                ways = reached[before]
                if scaled:
                    ways = np.ldexp(ways, scale[node[open_]] - scale[before])
                left[open_] -= ways * self.weights[found[size, node[open_]]]
                taken = left[open_] < 0
                drawn[open_[taken]] = size
                open_ = open_[~taken]
                if not len(open_):
                    break
            steps.append((word, found[drawn, node]))
            counts[word] += 1
            place = place - drawn
            word, place = word[place > 0], place[place > 0]
        ends = np.cumsum(counts)
        pieces = np.empty(ends[-1], np.int32)
        for step, (word, piece) in enumerate(steps, 1):
            pieces[ends[word] - step] = piece
        return pieces, counts


def sample_pieces(docs: DataFrame, model: str, key: str = "doc_id", seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """``docs`` (text, ``key`` and any others) with ``pieces``, the ids of a sampled segmentation,
    in place of an input column of that name.

    ``model`` is the path of a SentencePiece model that the driver reads; it must have pieces for
    single bytes.  A higher ``sharpness`` prefers frequent pieces more.  Rows with equal key and
    text get equal pieces; a null key counts as one value.  Null and empty texts have no pieces.
    """
    with open(model, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    row_key = free_name(docs, "row_key")

    def start():
        lattices = PieceLattices(content.value, sharpness)

        def encode(part: pa.RecordBatch) -> list[pa.Array]:
            data, bounds = text_bytes(part.column("text"))
            words, counts = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = WORD.findall(b" " + data[a:b].tobytes()) if b > a else []  # the model puts a blank before a text
                words += own
                counts.append(len(own))
            ends = np.cumsum(counts)
            place = np.arange(len(words)) - np.repeat(ends - counts, counts)
            keys = part.column(row_key).to_numpy(zero_copy_only=False).view(np.uint64)
            seeds = mix(np.repeat(mix(keys), counts) + place.astype(np.uint64))
            pieces, per_word = lattices.sample(words, seeds)
            offsets = np.append(0, np.cumsum(per_word))[np.append(0, ends)]
            return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(pieces))]

        return encode

    keyed = docs.withColumn(row_key, F.xxhash64(F.lit(seed), F.col(key)))
    return add_columns(keyed, "pieces array<int>", start, limit=SLICE_BYTES).drop(row_key)


def join_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``pieces`` stand for; null pieces give an empty text."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    table = []
    for piece in range(pieces.get_piece_size()):
        name = pieces.id_to_piece(piece)
        hidden = pieces.is_control(piece) or pieces.is_unknown(piece)
        table.append(bytes([int(name[1:-1], 16)]) if pieces.is_byte(piece) else b"" if hidden else name.replace(BLANK, " ").encode())
    contents = encoded.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = contents.value
        for batch in batches:
            texts = []
            for pieces in batch.column("pieces"):
                ids = pieces.values.to_numpy().tolist() if pieces.is_valid else []
                texts.append(b"".join(map(content.__getitem__, ids))[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))
