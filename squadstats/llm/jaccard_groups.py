"""Groups of documents whose word shingles largely agree.

Two documents are linked when the Jaccard similarity of their sets of shingles reaches a
threshold.  Finding the links follows the size of the sets:

* Light (small) sets list their fixed-size subsets: all that are left when as many shingles are taken away
  as a linked partner may lack.  Linked sets have one in common: their intersection.
* Heavy (large) sets are cut into blocks by shingle hash, with an inverted list for each
  block's content.  A pair that may differ in d shingles has d + SPARE_BLOCKS blocks, so it
  agrees on many.  Scanning the lists counts the blocks on which two sets agree.

The boundary between them is where listing subsets begins to cost more than scanning lists.
Sets that agree on enough keys form families, and within a family the sets themselves are
compared.  Documents that merely share a passage agree on few blocks and form no family.

Agreement is counted with the smallest document on each list.  Where common passages fill a
document, many others may stand between it and its partner, so documents that agree with others on
many blocks look for partners once more, by keys that only similar sets have in common.  Small sets
have few blocks, of which even a linked pair may share only one, so any agreement sends them there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.partitioning import bounded_broadcast
from ..sources.outputs import checkpoint
from .components import connected_components
from .key_exchange import NO_ID, document_ids, exchange, grouped, packed, received, to_bytes
from .text_columns import free_name, text_bytes
from .word_hashes import WordHasher, mix, ngrams, owners

SHINGLE = 5
THRESHOLD = 80  # per cent
#: Blocks beyond those that a linked pair's differences can touch: with them, the chance that
#: such a pair agrees on no block that holds a shingle is below one in a hundred million.
SPARE_BLOCKS = 16
#: Share of its blocks on which a pair must agree for a place in one family.  Pairs that merely share
#: a passage agree on a few hundredths.
FAMILY_SHARE = 0.125
#: From this size on, a linked pair agrees on twice FAMILY_SHARE of its 129 or more blocks (on 40 % on
#: average), with the same certainty as that of SPARE_BLOCKS.
SURE_SIZE = 256
#: Hashes in a key that only similar sets have in common: each agrees with a chance equal to the
#: similarity.  There are as many keys as leave a linked pair a chance of MISSED to have none in common.
KEY_HASHES = 10
MISSED = 1e-8
#: Cost of scanning an inverted list, in subsets listed.
SCAN_COST = 8
#: Documents of a family that are compared at once; larger families are compared part by part.
FAMILY_PART = 1000
SUBSET_KEY = 31  # a key that suffices for a place in one family; the kinds below it are size classes
AGREEMENTS = "a long, b long, share double, size long"


class ShingleSets:
    """Each text's set of shingles: A-Z in lower case, words between white space."""

    def __init__(self) -> None:
        self.hasher = WordHasher(fold=True)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sets' hashes, ascending within each text, and the index of each text's first."""
        words, starts = self.hasher(*text_bytes(texts))
        rows = owners(starts)
        shingles = ngrams(words, SHINGLE)
        whole = rows[: len(shingles)] == rows[SHINGLE - 1 :]
        parts, part_rows = [shingles[whole]], [rows[: len(shingles)][whole]]
        counts = np.diff(starts)
        for size in range(1, SHINGLE):  # a text of fewer words is one shingle
            short = np.flatnonzero(counts == size)
            if len(short):
                runs = ngrams(words, size)[starts[short]]
                parts.append(mix(runs + np.uint64(size)))
                part_rows.append(short)
        hashes, rows = np.concatenate(parts), np.concatenate(part_rows)
        order = np.argsort(hashes)
        order = order[np.argsort(rows[order].astype(np.uint16 if len(starts) < 1 << 16 else np.int64), kind="stable")]
        hashes, rows = hashes[order], rows[order]
        fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
        return hashes[fresh], np.searchsorted(rows[fresh], np.arange(len(starts)))


def most_differences(size: int, threshold: int) -> int:
    """Shingles that are in one set only, at most, when linked sets have ``size`` or fewer each."""
    return 2 * size * (100 - threshold) // (100 + threshold)


def subset_count(size: int, threshold: int) -> int:
    return sum(comb(size, k) for k in range(size * (100 - threshold) // 100 + 1))


def light_limit(threshold: int) -> int:
    """The largest size at which listing subsets costs no more than scanning a list per shingle."""
    size = 1
    while subset_count(size + 1, threshold) <= SCAN_COST * (size + 1):
        size += 1
    return size


def subset_keys(shingles: np.ndarray, threshold: int) -> np.ndarray:
    """A key for each subset that a linked partner may have in common with this set."""
    total = shingles.sum(dtype=np.uint64)
    keys = [np.array([total])]
    for taken in range(1, len(shingles) * (100 - threshold) // 100 + 1):
        if taken < len(shingles):
            chosen = np.array(list(combinations(range(len(shingles)), taken)))
            keys.append(total - shingles[chosen].sum(axis=1, dtype=np.uint64))
    return np.concatenate(keys)


def block_keys(shingles: np.ndarray, rows: np.ndarray, size_class: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each block that holds shingles, and its row.  ``size_class`` is per shingle:
    the binary logarithm of the size of the larger set that a link is sought with.
    """
    if not len(shingles):
        return shingles, rows
    blocks = np.array([block_count(c, threshold) for c in range(SUBSET_KEY)], np.uint64)[size_class]
    block = (shingles >> np.uint64(32)) * blocks >> np.uint64(32)
    firsts = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (rows[1:] != rows[:-1])))
    content = np.add.reduceat(mix(shingles), firsts)
    keys = mix(content + block[firsts] * np.uint64(0x9E3779B97F4A7C15))
    return keys & ~np.uint64(31) | size_class[firsts].astype(np.uint64), rows[firsts]


def block_count(size_class: int, threshold: int) -> int:
    return most_differences((2 << size_class) - 1, threshold) + SPARE_BLOCKS


def shared_keys(docs: DataFrame, threshold: int) -> DataFrame:
    """Two kinds of rows.  With a ``share``: documents a and b agree on that share of their
    keys, b being the smallest id with each of those keys.  Without: document a has ``size``
    shingles, and b is a hash of the whole set.
    """
    light = light_limit(threshold)

    def start():
        sets = ShingleSets()

        def send(part: pa.RecordBatch, parts: int) -> Iterator[tuple]:
            ids = document_ids(part)
            shingles, starts = sets(part.column("text"))
            sizes, rows = np.diff(starts), owners(starts)
            sums = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
            whole = sums[starts[1:]] - sums[starts[:-1]]
            yield int(whole[0] % np.uint64(parts)), True, to_bytes(whole), ids.tobytes(), sizes.astype(np.uint32).tobytes()
            keys, key_rows = [], []
            for row in np.flatnonzero((sizes > 0) & (sizes <= light)):
                own = mix(subset_keys(shingles[starts[row] : starts[row + 1]], threshold)) | np.uint64(SUBSET_KEY)
                keys.append(own)
                key_rows.append(np.full(len(own), row))
            # A set also seeks partners of the next size class, if it may be linked with one.
            size_class = np.frexp(np.maximum(sizes, 1))[1] - 1
            heavy = sizes * 100 >= threshold * (light + 1)
            upper = heavy & (sizes * 100 >= threshold * (2 << size_class))
            for seekers, above in ((heavy, 0), (upper, 1)):
                own = seekers[rows]
                k, r = block_keys(shingles[own], rows[own], size_class[rows[own]] + above, threshold)
                keys.append(k)
                key_rows.append(r)
            keys, key_rows = np.concatenate(keys), np.concatenate(key_rows)
            order = np.argsort(key_rows, kind="stable")
            order = order[ids[key_rows[order]] != NO_ID]
            yield from packed(keys[order], key_rows[order], ids, parts)

        return send

    return exchange(docs, start, agreements(threshold), AGREEMENTS)


def similar_keys(docs: DataFrame, threshold: int) -> DataFrame:
    """Rows of the first kind of ``shared_keys``, from keys that only similar sets have in common."""
    count = ceil(log(MISSED) / log1p(-((threshold / 100) ** KEY_HASHES)))
    multipliers = np.random.default_rng(20240307).integers(1, 1 << 63, (count, KEY_HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def start():
        sets = ShingleSets()

        def send(part: pa.RecordBatch, parts: int) -> Iterator[tuple]:
            ids = document_ids(part)
            shingles, starts = sets(part.column("text"))
            rows = np.flatnonzero((np.diff(starts) > 0) & (ids != NO_ID))
            if not len(rows):
                return
            keys = np.zeros((len(rows), count), np.uint64)
            for place, own in enumerate(multipliers):
                for multiplier in own:
                    keys[:, place] = mix(keys[:, place] + np.minimum.reduceat(shingles * multiplier, starts[rows]))
            yield from packed(keys.ravel() | np.uint64(SUBSET_KEY), np.repeat(rows, count), ids, parts)

        return send

    return exchange(docs, start, agreements(threshold), AGREEMENTS)


def agreements(threshold: int):
    """A function that turns the keys and sets received into the rows that ``shared_keys`` describes."""

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "share", "size"]
        keys, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for settled, k, i, counts in received(batches):
            if settled:
                columns = [pa.array(i), pa.array(k.view(np.int64)), pa.nulls(len(i), pa.float64()), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=names)
            else:
                keys.append(k)
                ids.append(np.repeat(i, counts))
        keys, ids = np.concatenate(keys), np.concatenate(ids)
        places, own, smallest = grouped(keys, ids)
        if not len(places):
            return
        weights = np.array([1 / block_count(c, threshold) for c in range(SUBSET_KEY)] + [1.0])
        weight = weights[(keys[places] & np.uint64(31)).astype(np.int64)]
        order = np.lexsort((smallest, own))
        own, smallest, weight = own[order], smallest[order], weight[order]
        firsts = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (smallest[1:] != smallest[:-1])))
        columns = [pa.array(own[firsts]), pa.array(smallest[firsts]), pa.array(np.add.reduceat(weight, firsts)), pa.nulls(len(firsts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    return receive


def compared(threshold: int):
    """A function that links the documents of one family part: it returns enough links to join
    all that are connected, not every linked pair.
    """

    def compare(family: pa.Table) -> pa.Table:
        family = family.combine_chunks()
        ids = family.column("doc_id").to_numpy()
        texts = family.column("text").combine_chunks()
        shingles, starts = ShingleSets()(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
        _, codes = np.unique(shingles, return_inverse=True)
        sizes = np.diff(starts)
        group, pairs = np.arange(len(ids)), []
        mark = np.zeros(len(codes) + 1, np.int32)
        for row in range(len(ids) - 1):
            if not sizes[row] or (group[row + 1 :] == group[row]).all():
                continue
            own = codes[starts[row] : starts[row + 1]]
            mark[own] = 1
            found = np.append(0, np.cumsum(mark[codes[starts[row + 1] :]]))
            ends = starts[row + 1 :] - starts[row + 1]
            common = found[ends[1:]] - found[ends[:-1]]
            mark[own] = 0
            linked = 100 * common >= threshold * (sizes[row] + sizes[row + 1 :] - common)
            for other in (np.flatnonzero(linked) + row + 1).tolist():
                if group[other] != group[row]:
                    pairs.append((row, other))
                    group[group == group[other]] = group[row]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return compare


def similar_groups(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to, its own included.

    Texts of fewer than five words are one shingle; empty and null texts have none and are
    linked with nothing.  Rows with the same doc_id count as one document.  A row without a
    doc_id is linked with nothing and has no component_id.
    """
    found = checkpoint(shared_keys(docs, threshold))
    sets = found.where("share is null").select(F.col("a").alias("doc_id"), F.col("b").alias("whole"), "size")
    # Of documents with equal sets, one is compared for all.
    known = sets.where(F.col("size") > 0).where(F.col("doc_id") != int(NO_ID))
    distinct = checkpoint(known.groupBy("whole", "size").agg(F.min("doc_id").alias("first")))
    copies = known.join(distinct, ["whole", "size"]).where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    agreeing = checkpoint(found.where("a != b and share is not null").groupBy("a", "b").agg(F.sum("share").alias("share")))
    crowded = agreeing.groupBy("a").agg(F.sum("share").alias("share")).where(F.col("share") >= FAMILY_SHARE)
    small = agreeing.select(F.explode(F.array("a", "b")).alias("a")).distinct().join(distinct.where(F.col("size") < SURE_SIZE), F.col("a") == F.col("first"), "left_semi")
    again = bounded_broadcast(crowded.join(distinct, F.col("a") == F.col("first"), "left_semi").select("a").union(small).distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    similar = similar_keys(texts.join(again, F.col("doc_id") == F.col("a"), "left_semi"), threshold).where("a != b")
    families = connected_components(agreeing.where(F.col("share") >= FAMILY_SHARE).select("a", "b").union(similar.select("a", "b")))
    members = distinct.join(families, F.col("first") == F.col("node")).select("component", "first")
    links = checkpoint(copies.union(compared_families(docs, members, threshold)))
    groups = connected_components(links)
    return sets.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif(F.coalesce("component", "doc_id"), F.lit(int(NO_ID))).alias("component_id"),
    )


def compared_families(docs: DataFrame, members: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) within each family of ``members`` (component, first).  A large family is
    dealt into parts, and each pair of parts is compared in a task of its own.
    """
    parts = members.groupBy("component").agg(F.ceil(F.count("*") / FAMILY_PART).alias("parts"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("first"), F.col("parts"))
    placed = members.join(parts, "component").select(
        F.col("first"), "component",
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: F.array(F.least(x, own), F.greatest(x, own)))).alias("pair"),
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    family = texts.join(bounded_broadcast(placed), F.col("doc_id") == F.col("first")).select("doc_id", "text", "component", "pair")
    return family.groupBy("component", "pair").applyInArrow(compared(threshold), "a long, b long")


def one_of_each_group(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` without those that are linked, directly or through others, with a document of a
    smaller doc_id.  Of rows with the same doc_id and text, one stays.  Documents without a
    doc_id are linked with nothing.
    """
    name = free_name(docs, "dropped_id")
    dropped = similar_groups(docs, threshold).where("component_id < doc_id").select(F.col("doc_id").alias(name)).distinct()
    left = docs.join(bounded_broadcast(dropped), F.col("doc_id") == F.col(name), "left_anti")
    # Only texts whose doc_id occurs again need to meet.
    again = bounded_broadcast(docs.groupBy(F.col("doc_id").alias(name)).agg(F.count("*").alias("n")).where("n > 1").select(name))
    same = F.col("doc_id").eqNullSafe(F.col(name))
    return left.join(again, same, "left_anti").union(left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
