"""Ranked search for the documents that share the most telling terms with an item.

A document is a sparse vector of how much each term counts in it, an item one of how much each
term matters, and the score is their inner product, in whole numbers.  Every task grows ball trees
over its documents: a node knows the centre of its documents and the farthest distance from it, so
no document below it can score more than a bound.  Nodes are visited best first, and those that
can't reach an item's results are left out.  The documents of a leaf are scored exactly.

Distances are taken in each band of terms apart, where a band holds terms that occur in the same
items.  So documents on other subjects, or in other languages, are far from no item's terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.outputs import fresh_folder, write_and_read
from .key_exchange import NO_ID, document_ids
from .terms import split_terms, tallied, term_bytes
from .text_columns import share, slices

#: Weights of terms in items (terms times items) that are sent to each task at once.
BLOCK = 4_000_000
BANDS = 256
#: Numbers that one tree holds at most (a document has one for each term and band), and terms in one leaf.
TREE, LEAF = 4_000_000, 8_000
#: Bounds are raised by this share, far more than rounding can take from them.
SAFE = 1e-9


class Items:
    """The weights of a block of items: ``weights`` has a row for each term and a column for each item."""

    def __init__(self, terms: list[Counter], vocabulary: list[str], found_in: dict[int, int], documents: int) -> None:
        place = {term: i for i, term in enumerate(vocabulary)}
        idf = np.array([floor(1000 * log((2 * documents + 2) / (2 * found_in.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
        self.weights = np.zeros((len(vocabulary), len(terms)), np.int64)
        for item, own in enumerate(terms):
            for term, times in own.items():
                self.weights[place[term], item] = times * idf[place[term]]
        # What an item's vector is divided by, a document's is multiplied by: it evens out both lengths.
        self.scale = np.sqrt(np.maximum(idf, 1))
        self.scaled = np.ascontiguousarray((self.weights / self.scale[:, None]).T)
        self.bands = term_bands(self.scaled)
        self.lengths = np.stack([np.sqrt((self.scaled[:, self.bands == b] ** 2).sum(axis=1)) for b in range(BANDS)])


def term_bands(items: np.ndarray) -> np.ndarray:
    """A band for each column of ``items``: rows are grouped around the rows least like each other,
    and a column goes to the group that has most of it.
    """
    unit = items / np.maximum(np.sqrt((items**2).sum(axis=1, keepdims=True)), 1e-300)
    chosen = [0]
    near = unit @ unit[0]
    while len(chosen) < BANDS:
        chosen.append(int(np.argmin(near)))
        near = np.maximum(near, unit @ unit[chosen[-1]])
    centres = unit[chosen]
    for _ in range(10):
        group = np.argmax(unit @ centres.T, axis=1)
        held = np.stack([unit[group == b].sum(axis=0) for b in range(BANDS)])
        centres = held / np.maximum(np.sqrt((held**2).sum(axis=1, keepdims=True)), 1e-300)
    return np.argmax(held, axis=0)


class Vectors:
    """Documents as sparse vectors: each one's terms and impacts lie between two ``starts``."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        self.ids, self.starts, self.terms, self.impacts = ids, starts, terms, impacts

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.append(0, np.cumsum(sizes))
        places = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(self.ids[rows], starts, self.terms[places], self.impacts[places])


class Ball:
    """A node of the tree.  Its two children are made when they are asked for."""

    def __init__(self, vectors: Vectors, items: Items) -> None:
        self.vectors, self.items = vectors, items
        documents, size = len(vectors.ids), len(items.scale)
        self.rows = np.repeat(np.arange(documents), np.diff(vectors.starts))
        self.values = vectors.impacts * items.scale[vectors.terms]
        self.centre = np.bincount(vectors.terms, self.values, size) / documents
        inner = np.bincount(items.bands, self.centre**2, BANDS)
        cell = self.rows * BANDS + items.bands[vectors.terms]
        gaps = self.values * (self.values - 2 * self.centre[vectors.terms])
        self.gaps = np.bincount(cell, gaps, documents * BANDS).reshape(-1, BANDS) + inner
        largest = np.bincount(cell, self.values**2, documents * BANDS).reshape(-1, BANDS).max(axis=0)
        self.radii = np.sqrt(np.maximum(self.gaps.max(axis=0), 0) + SAFE * (largest + inner))

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """What no document here can exceed in score, for each of ``items``."""
        return (self.items.scaled[items] @ self.centre + self.radii @ self.items.lengths[:, items]) * (1 + SAFE) + 1

    def is_leaf(self) -> bool:
        return len(self.vectors.terms) <= LEAF or len(self.vectors.ids) == 1

    def children(self) -> Iterator[Ball]:
        """The documents nearer to one of two distant documents, and those nearer to the other."""
        one = self._dense(int(np.argmax(self.gaps.sum(axis=1))))
        squares = np.bincount(self.rows, self.values * (self.values - 2 * one[self.vectors.terms]), len(self.vectors.ids))
        across = self._dense(int(np.argmax(squares))) - one
        order = np.argsort(np.bincount(self.rows, self.values * across[self.vectors.terms], len(self.vectors.ids)), kind="stable")
        for half in np.array_split(order, 2):
            yield Ball(self.vectors.take(half), self.items)

    def _dense(self, row: int) -> np.ndarray:
        vector = np.zeros(len(self.centre))
        own = slice(self.vectors.starts[row], self.vectors.starts[row + 1])
        vector[self.vectors.terms[own]] = self.values[own]
        return vector

    def scores(self, items: np.ndarray) -> np.ndarray:
        """The exact score of each document (row) for each of ``items``."""
        products = self.items.weights[np.ix_(self.vectors.terms, items)] * self.vectors.impacts[:, None]
        return np.add.reduceat(products, self.vectors.starts[:-1], axis=0)


class Best:
    """The ``most`` best documents of each item so far."""

    def __init__(self, items: int, most: int) -> None:
        self.scores, self.ids = np.zeros((items, most), np.int64), np.zeros((items, most), np.int64)

    def search(self, root: Ball) -> None:
        order, every = count(), np.arange(len(self.scores))
        waiting: list[tuple] = []

        def wait(ball: Ball, items: np.ndarray) -> None:
            bounds = ball.bounds(items)
            heappush(waiting, (-float((bounds - self.scores[items, -1]).max()), next(order), ball, items, bounds))

        wait(root, every)
        while waiting:
            _, _, ball, items, bounds = heappop(waiting)
            items = items[bounds >= self.scores[items, -1]]
            if not len(items):
                continue
            if ball.is_leaf():
                self.add(ball.vectors.ids, items, ball.scores(items))
            else:
                for child in ball.children():
                    wait(child, items)

    def add(self, ids: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= np.maximum(self.scores[items, -1], 1)
        for place in np.flatnonzero(good.any(axis=0)):
            item, own = items[place], good[:, place]
            all_scores, all_ids = np.append(self.scores[item], scores[own, place]), np.append(self.ids[item], ids[own])
            first = np.lexsort((all_ids, -all_scores))[: self.scores.shape[1]]
            self.scores[item], self.ids[item] = all_scores[first], all_ids[first]


def document_vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(doc_id, n, terms, times): a text's number of terms, and which of ``vocabulary`` it has how often."""
    known = share(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        becomes, places = term_bytes(digits=True), pa.array(known(), pa.large_string())
        for batch in batches:
            for part in slices(batch, "text"):
                terms, codes, rows = split_terms(part.column("text"), becomes)
                place = pc.index_in(terms, places).fill_null(-1).to_numpy()[codes]
                own, found, times = tallied(place[place >= 0], rows[place >= 0], len(places))
                offsets = pa.array(np.searchsorted(own, np.arange(len(part) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (found, times)]
                n = np.bincount(rows, minlength=len(part))
                yield pa.RecordBatch.from_arrays([pa.array(document_ids(part)), pa.array(n), *lists], names=["doc_id", "n", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def trees(batches: Iterator[pa.RecordBatch], items: Items, documents: int, all_terms: int) -> Iterator[Ball]:
    """Trees over all documents with one of the items' terms."""
    held: list[Vectors] = []

    def tree() -> Ball:
        sizes = np.concatenate([np.diff(v.starts) for v in held])
        joined = [np.concatenate([getattr(v, name) for v in held]) for name in ("ids", "terms", "impacts")]
        held.clear()
        return Ball(Vectors(joined[0], np.append(0, np.cumsum(sizes)), *joined[1:]), items)

    for batch in batches:
        terms, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
        sizes = batch.column("terms").value_lengths().to_numpy().astype(np.int64)
        length = 25 + 75 * batch.column("n").to_numpy() * documents // all_terms
        impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes))
        some = sizes > 0
        held.append(Vectors(batch.column("doc_id").to_numpy()[some], np.append(0, np.cumsum(sizes[some])), terms, impacts))
        if sum(len(v.terms) + BANDS * len(v.ids) for v in held) >= TREE:
            yield tree()
    if any(len(v.ids) for v in held):
        yield tree()


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """The items' ids and terms, in blocks that can be sent to every task."""
    becomes = term_bytes(digits=True)
    ids, terms, vocabulary = [], [], set()
    for row in items.select("item_id", F.col("text").cast("string").alias("text")).distinct().toLocalIterator():
        distinct, codes, _ = split_terms(pa.array([row["text"]], pa.string()), becomes)
        if row["item_id"] is None or not len(codes):
            continue
        own = Counter(dict(zip(distinct.to_pylist(), np.bincount(codes).tolist())))
        if ids and len(vocabulary | own.keys()) * (len(ids) + 1) > BLOCK:
            yield ids, terms
            ids, terms, vocabulary = [], [], set()
        ids.append(row["item_id"])
        terms.append(own)
        vocabulary |= own.keys()
    if ids:
        yield ids, terms


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` documents of ``docs`` (doc_id, text) that score
    highest for each of ``items`` (item_id, text), from rank 1.

    Only scores above 0 count, and equal ones follow doc_id, a null one first.  Null and empty texts
    have no terms: such documents are never found, and such items find none.  Nor do items without an
    item_id.  Repeated items count once, repeated documents each.  Documents are read once for every
    block of items; a block has at most four million pairs of a term and an item.
    """
    spark, found = docs.sparkSession, None
    for ids, terms in item_blocks(items):
        vocabulary = sorted(set().union(*terms))
        vectors = write_and_read(spark, document_vectors(docs, vocabulary), fresh_folder(spark, "term_vectors"))
        documents, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        found_in = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        block = share(docs, Items(terms, vocabulary, found_in, documents))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = block()
            best = Best(items.weights.shape[1], most)
            for root in trees(batches, items, documents, max(all_terms, 1)):
                best.search(root)
            item, place = np.nonzero(best.scores)
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(best.ids[item, place]), pa.array(best.scores[item, place])], names=["item", "doc_id", "score"])

        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = vectors.mapInArrow(run, "item long, doc_id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        own = ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
        found = own if found is None else found.union(own)
    if found is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found
