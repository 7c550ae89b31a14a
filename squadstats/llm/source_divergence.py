"""How far the vocabulary of each source departs from that of its language and of other sources.

A term's share in a group of documents follows from two counts alone.  So terms with the same
counts in a source and in its language form one cell, for which the difference is computed once;
cells are ranked by how many terms they hold, and only those that reach the report are expanded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.partitioning import bounded_broadcast
from ..sources.outputs import checkpoint
from .terms import split_terms, tallied, term_bytes
from .text_columns import slices

#: Terms in fewer documents of a language are ignored there.
LEAST_DOCS = 30
#: Each term counts as seen this many times more, so that no share is 0.
ADDED = 5
SHARES_OF = 1_000_000_000
MOST_TERMS = 50
#: Bytes of counts that a task gathers before it passes them on; more means fewer rows to send.
GATHERED_BYTES = 32 << 20
#: Shares of terms in sources that a task compares at once.
COMPARED = 200_000
GROUP = ["lang", "source"]


def counted(part: pa.RecordBatch, becomes: np.ndarray) -> pa.Table:
    """Each term's occurrences in the texts of ``part``, and texts with it, by group."""
    terms, codes, rows = split_terms(part.column("text"), becomes)
    langs, sources = (part.column(name).dictionary_encode() for name in GROUP)
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    rows, codes, n = tallied(codes, rows, len(terms))
    pairs, places = np.unique(group[rows] * max(len(terms), 1) + codes, return_inverse=True)
    group, codes = np.divmod(pairs, max(len(terms), 1))
    return pa.table({
        "lang": langs.dictionary.take(pa.array(group // len(sources.dictionary))),
        "source": sources.dictionary.take(pa.array(group % len(sources.dictionary))),
        "term": terms.take(pa.array(codes)).cast(pa.string()),
        "n": pa.array(np.bincount(places, n, len(pairs)).astype(np.int64)),
        "n_docs": pa.array(np.bincount(places, minlength=len(pairs))),
    })


def gathered(tables: Iterator[pa.Table], limit: int) -> Iterator[pa.Table]:
    """The counts of ``tables`` in fewer rows: equal terms are added up until the distinct ones fill half of ``limit`` bytes."""
    held: list[pa.Table] = []

    def added_up() -> pa.Table:
        sums = pa.concat_tables(held).group_by([*GROUP, "term"], use_threads=False).aggregate([("n", "sum"), ("n_docs", "sum")])
        return pa.table({name: sums.column(name if name in (*GROUP, "term") else f"{name}_sum") for name in held[0].column_names})

    for table in tables:
        held.append(table)
        if sum(t.nbytes for t in held) > limit:
            held = [added_up()]
            if held[0].nbytes > limit // 2:
                yield held.pop()
    if held:
        yield added_up()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): each term's occurrences, and documents with it, by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        becomes = term_bytes(digits=False)
        parts = (counted(part, becomes) for batch in batches for part in slices(batch, "text"))
        for table in gathered(parts, GATHERED_BYTES):
            yield from table.to_batches()

    found = docs.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")
    return found.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column | str, total: str, terms: str) -> Column:
    """A term's share in a group where it occurs ``n`` times, in billionths and above 0."""
    wide = lambda value: F.col(value).cast("decimal(20,0)") if isinstance(value, str) else value.cast("decimal(20,0)")
    part = (F.lit(SHARES_OF).cast("decimal(10,0)") * (wide(n) + ADDED))
    return F.call_function("div", part, wide(total) + F.lit(ADDED) * wide(terms)) + 1


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for each language and source that occur together in
    ``docs`` (text, lang, source).

    Part ``pair`` ranks the other sources of the language by how far all their terms' shares are
    from the source's, summed.  Part ``term`` ranks the 50 terms whose share in the source exceeds
    that in the language most.  Ranks begin with 1 for the greatest value; equal values follow the
    items' UTF-8 order.  A null text, lang or source counts as empty.  Terms are runs of letters
    with A-Z in lower case, and count if 30 or more of the language's documents have them.
    """
    known = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)])
    counts = checkpoint(term_counts(known))
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= LEAST_DOCS)
    kept = checkpoint(counts.select(*GROUP, "term", "n").join(common.drop("n_docs"), ["lang", "term"]))
    languages = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = bounded_broadcast(
        known.select(*GROUP).distinct().join(totals, GROUP, "left").join(languages, "lang", "left")
        .select(*GROUP, *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")]))
    return source_pairs(kept, groups).union(leading_terms(kept, groups))


def leading_terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    cells = kept.groupBy(*GROUP, "n", "lang_n").agg(F.count("*").alias("held")).join(groups, GROUP)
    own, whole = share("n", "total", "terms"), share("lang_n", "lang_total", "terms")
    valued = checkpoint(cells.where(own > whole).select(*GROUP, "n", "lang_n", "held", (own - whole).alias("value")))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    values = valued.groupBy(*GROUP, "value").agg(F.sum("held").alias("held"))
    above = F.coalesce(F.sum("held").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = values.withColumn("above", above).where(F.col("above") < MOST_TERMS).select(*GROUP, "value")
    leading = bounded_broadcast(valued.join(reached, [*GROUP, "value"]).select(*GROUP, "n", "lang_n", "value"))
    terms = kept.join(leading, [*GROUP, "n", "lang_n"]).select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return ranked(terms).where(F.col("rank") <= MOST_TERMS)


def ranked(items: DataFrame) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return items.withColumn("rank", F.row_number().over(order))


def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each two sources, how far their shares of one block of terms are apart.

    A row without a term gives a source's share of all terms that it lacks.
    """
    table = pa.Table.from_batches(batches)
    sources, terms = (table.column(name).combine_chunks().dictionary_encode() for name in ("source", "term"))
    source, p = sources.indices.to_numpy(), table.column("p").to_numpy()
    lacking = terms.indices.is_null().to_numpy(zero_copy_only=False)
    shares = np.zeros((len(sources.dictionary), len(terms.dictionary)), np.int64)
    shares[source[lacking]] = p[lacking][:, None]
    shares[source[~lacking], terms.indices.drop_null().to_numpy()] = p[~lacking]
    lang = table.column("lang")[0].as_py()
    for place in range(len(shares) - 1):
        apart = np.abs(shares[place + 1 :] - shares[place]).sum(axis=1)
        others = sources.dictionary[place + 1 :]
        repeated = [pa.array([value] * len(others), pa.string()) for value in (lang, sources.dictionary[place].as_py())]
        yield pa.RecordBatch.from_arrays([*repeated, others.cast(pa.string()), pa.array(apart)], names=["lang", "source", "item", "value"])


def source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms of a language are dealt into blocks, so that one task compares a bounded number."""
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    blocks = F.ceil((F.col("terms") * F.col("sources") + 1) / COMPARED)
    sized = bounded_broadcast(groups.join(sizes, "lang").withColumn("blocks", blocks))
    present = kept.join(sized, GROUP).select(
        *GROUP, F.pmod(F.xxhash64("term"), "blocks").alias("block"), "term", share("n", "total", "terms").alias("p"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    lacking = sized.select(*GROUP, every.alias("block"), F.lit(None).cast("string").alias("term"), F.coalesce(
        F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")), F.lit(0)).alias("p"))
    halves = present.union(lacking).groupBy("lang", "block").applyInArrow(distances, "lang string, source string, item string, value long")
    # Blocks may name the two sources of a pair in either order.
    summed = halves.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = summed.select("lang", "value", both.alias("pair")).select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    return ranked(pairs)
