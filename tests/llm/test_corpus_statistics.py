"""Search, exact copies and vocabulary audits, compared with the plainest program that gives their result."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest

from squadstats.llm import exact_copies, lexical_search, source_divergence

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
#: Made up for the test.
ITEMS = [(1, "The lantern, the RIVER0 and stone1!"), (2, "one two three"), (3, None), (None, "one"), (4, "--"), (2, "one two three"), (5, "漢字 zzz")]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def terms(text, digits=True):
    return re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+" if digits else "[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", (text or "").translate(LOWER))


def expected_search(texts, items, most):
    own = [(doc, Counter(terms(text))) for doc, text in texts]
    documents, total = sum(1 for _, c in own if c), sum(c.total() for _, c in own)
    found_in = Counter(t for _, c in own for t in c)
    for item, text in set(items):
        scores = []
        for doc, c in own:
            m = 25 + 75 * c.total() * documents // max(total, 1)
            weight = lambda t: floor(1000 * log((2 * documents + 2) / (2 * found_in[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text)), doc is not None, doc or 0))
        for rank, (score, known, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1):
            if item is not None:
                yield item, rank, doc if known else None, -score


@pytest.mark.parametrize("most", [1, 3, 50])
def test_search(spark, docs, most, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    texts = [tuple(r) for r in docs.collect()]
    assert rows(lexical_search.search_documents(docs, items, most)) == Counter(expected_search(texts, ITEMS, most))
    monkeypatch.setattr(lexical_search, "BLOCK", 1)  # every item is a block of its own
    assert rows(lexical_search.search_documents(docs, items, most)) == Counter(expected_search(texts, ITEMS, most))


def test_search_of_the_tables(spark, small):
    docs, items = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "benchmark"))
    texts, wanted = ([tuple(r) for r in df.collect()] for df in (docs.select("doc_id", "text"), items.select("item_id", "text")))
    assert rows(lexical_search.search_documents(docs, items)) == Counter(expected_search(texts, wanted, 10))


def test_no_bound_is_below_a_score():
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    wanted = [Counter(random.choice(words, 8).tolist()) for _ in range(12)]
    items = lexical_search.Items(wanted, words, dict(enumerate(random.integers(1, 90, 60).tolist())), 100)
    sizes = random.integers(1, 30, 200)
    found = np.concatenate([random.choice(60, n, replace=False) for n in sizes])
    ball = lexical_search.Ball(lexical_search.Vectors(np.arange(200), np.append(0, np.cumsum(sizes)), found, random.integers(1, 10**6, len(found))), items)
    every = np.arange(12)
    waiting = [ball]
    while waiting:
        ball = waiting.pop()
        assert (ball.bounds(every) >= ball.scores(every).max(axis=0)).all()
        waiting += list(ball.children()) if len(ball.vectors.ids) > 1 else []


def test_search_without_items_or_documents(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search_documents(docs, items.limit(0)).isEmpty()
    assert lexical_search.search_documents(docs.limit(0), items).isEmpty()


def expected_copies(texts):
    groups = defaultdict(list)
    for doc, text in texts:
        groups[text or ""].append(doc)
    for doc, text in texts:
        own = groups[text or ""]
        keep = max((d for d in own if d is not None), default=None)
        yield doc, sha256((text or "").encode()).hexdigest(), keep, len(own), keep == doc


COPY_COLUMNS = "doc_id", "text_sha256", "keep_id", "group_size", "kept"


def test_exact_copies(spark, docs):
    more = docs.union(docs.where("doc_id < 4").selectExpr("doc_id + 100", "text"))
    assert rows(exact_copies.mark_copies(more).select(*COPY_COLUMNS)) == Counter(expected_copies([tuple(r) for r in more.collect()]))


def test_exact_copies_where_all_fingerprints_are_equal(spark, docs, monkeypatch):
    monkeypatch.setattr(exact_copies, "fingerprint", lambda text: exact_copies.F.lit(7).cast("long"))
    assert rows(exact_copies.mark_copies(docs).select(*COPY_COLUMNS)) == Counter(expected_copies([tuple(r) for r in docs.collect()]))


def test_exact_copies_keep_or_replace_columns(spark, docs):
    crowded = docs.selectExpr("doc_id", "'kept' AS digest", "text", "-1 AS group_size", "'x' AS fingerprint")
    marked = exact_copies.mark_copies(crowded)
    assert marked.columns == ["doc_id", "digest", "text", "fingerprint", "text_sha256", "keep_id", "group_size", "kept"]
    assert marked.where("digest != 'kept' or fingerprint != 'x' or group_size < 1").isEmpty()
    assert exact_copies.mark_copies(docs.limit(0)).isEmpty()


def test_merged_filters_count_as_one_filter():
    random = np.random.default_rng(3)
    parts = [random.integers(0, 1 << 48, 500, dtype=np.uint64) % np.uint64(1 << 34) for _ in range(3)]
    parts[1][:200] = parts[0][:200]
    parts[2][:9] = parts[0][0]
    read = []
    for part in parts:
        own = exact_copies.merged(part, np.ones(len(part), np.int64))
        read += [exact_copies.read_filter(*row[1:]) for row in exact_copies.filter_rows(*own, 7)]
    found, counts = exact_copies.merged(*map(np.concatenate, zip(*read)))
    assert dict(zip(found.tolist(), counts.tolist())) == Counter(np.concatenate(parts).tolist())


def expected_divergence(texts, least):
    counts, found_in, whole = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in texts:
        own = terms(text, digits=False)
        counts[lang or "", source or ""].update(own)
        found_in[lang or ""].update(set(own))
        whole[lang or ""].update(own)
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in found_in[lang].items() if n >= least]
        shares = lambda c: [1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept]
        own, q = {s: shares(c) for (other, s), c in counts.items() if other == lang}, shares(whole[lang])
        for source, p in own.items():
            pairs = [(sum(abs(a - b) for a, b in zip(p, own[o])), o) for o in own if o != source]
            single = [(a - b, t) for a, b, t in zip(p, q, kept) if a > b and counts[lang, source][t]]
            for part, items, most in (("pair", pairs, None), ("term", single, 50)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda i: (-i[0], i[1].encode()))[:most], 1):
                    yield lang, source, part, item, value, rank


@pytest.mark.parametrize("block, gathered", [(700, 0), (source_divergence.COMPARED, 200_000), (source_divergence.COMPARED, source_divergence.GATHERED_BYTES)])
def test_source_divergence(spark, small, block, gathered, monkeypatch):
    monkeypatch.setattr(source_divergence, "COMPARED", block)
    monkeypatch.setattr(source_divergence, "GATHERED_BYTES", gathered)
    odd = [(None, "en", "src0"), ("The river", None, None), ("", "xx", "only"), ("", "xx", "other"), ("é ß É", "en", "")]
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text", "lang", "source").union(spark.createDataFrame(odd, "text string, lang string, source string"))
    texts = [tuple(r) for r in docs.collect()]
    crowded = docs.selectExpr("text", "lang", "source", "1 AS n", "'x' AS term", "2 AS value")
    assert rows(source_divergence.source_divergence(crowded)) == Counter(expected_divergence(texts, 30))


def test_gathered_counts_add_up():
    parts = [source_divergence.pa.table({"lang": ["a"] * 3, "source": ["s", "s", "t"], "term": ["x", f"y{i % 4}", "x"], "n": [i, 1, 2], "n_docs": [1, 1, 1]}) for i in range(50)]
    for limit in (0, 500, 1 << 20):
        found = defaultdict(lambda: [0, 0])
        tables = list(source_divergence.gathered(iter(parts), limit))
        for row in (row for table in tables for row in table.to_pylist()):
            found[row["source"], row["term"]][0] += row["n"]
            found[row["source"], row["term"]][1] += row["n_docs"]
        assert found == {("s", "x"): [1225, 50], ("t", "x"): [100, 50], **{("s", f"y{k}"): [len(range(k, 50, 4))] * 2 for k in range(4)}}
    assert [table.num_rows for table in tables] == [6]


def test_source_divergence_of_nothing(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
