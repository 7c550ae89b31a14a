"""Operators on word sequences, compared with the plainest program that gives their result."""

import random
import re
from collections import Counter, defaultdict

from squadstats.llm import decontamination, jaccard_groups, repeated_passages, source_quality
from squadstats.llm.word_hashes import WHITE_SPACE

SPACE = "\x20\x09-\x0D"


def words(text):
    return re.findall(f"[^{SPACE}]+", text or "")


def windows(sequence, size):
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def expected_kept(texts, size):
    first = {}
    for doc, text in texts:
        for w in windows(words(text), size) if doc is not None else []:
            first[w] = min(doc, first.get(w, doc))
    for doc, text in texts:
        own = words(text)
        gone = {j for i, w in enumerate(windows(own, size)) if doc is not None and first[w] < doc for j in range(i, i + size)}
        yield doc, " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)


def test_repeated_passages(spark, docs):
    texts = [tuple(r) for r in docs.collect()]
    assert rows(repeated_passages.remove_repeated_passages(docs)) == Counter(expected_kept(texts, 13))


def test_repeated_passages_of_the_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    texts = [tuple(r) for r in docs.collect()]
    assert rows(repeated_passages.remove_repeated_passages(docs)) == Counter(expected_kept(texts, 13))


def test_input_columns_are_kept_or_replaced(spark, docs):
    crowded = docs.selectExpr("'kept' AS other", "doc_id", "text", "-1 AS n_words", "'x' AS repeated_in", "'x' AS hits")
    result = repeated_passages.remove_repeated_passages(crowded.drop("repeated_in"))
    assert result.columns == ["other", "doc_id", "text", "hits", "n_words", "n_removed"]
    assert result.where("n_words < 0 or other != 'kept'").isEmpty()
    found = decontamination.find_items(crowded, spark.createDataFrame([(1, "one two")], "item_id long, text string"))
    assert found.columns == ["other", "doc_id", "text", "repeated_in", "n_words", "hits", "hit_items"]


def folded(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_hits(texts, items, size):
    known = defaultdict(set)
    for item, text in items:
        own = folded(text)
        for w in windows(own, min(size, len(own))) if own and item is not None else []:
            known[w].add(str(item))
    lengths = {len(w) for w in known}
    for doc, text in texts:
        own, hit, found = folded(text), set(), set()
        for n in lengths:
            for i, w in enumerate(windows(own, n)):
                if w in known:
                    hit.update(range(i, i + n))
                    found |= known[w]
        yield doc, len(own), len(hit), ",".join(sorted(found))


#: Made up for the test.
ITEMS = [(1, "The lantern. One, two THREE!"), (2, "three"), (3, None), (None, "one"), (4, "--"), (5, "c d e f g h i"), (6, "漢字 \U0001f600")]


def check_hits(docs, items, **options):
    found = decontamination.find_items(docs, items, **options)
    result = found.select("doc_id", "n_words", decontamination.hit_words(), "hit_items").collect()
    expected = expected_hits([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()], 10)
    assert Counter((a, b, c, ",".join(d)) for a, b, c, d in result) == Counter(expected)


def test_benchmark_items(spark, docs):
    texts = [tuple(r) for r in docs.collect()]
    more = [(n, text[5:]) for n, text in texts if text and len(text) > 200] + [(70, texts[0][1] + " " + texts[4][1])]
    items = spark.createDataFrame(ITEMS + more, "item_id long, text string")
    check_hits(docs, items)
    check_hits(docs, items, automaton_words=20)  # in several automata
    check_hits(docs, items.limit(0))


def test_benchmark_items_of_the_tables(spark, small):
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    check_hits(read("documents"), read("benchmark"))


def test_items_are_cut_out(spark):
    item = " ".join(f"q{i}" for i in range(12))
    text = " ".join(f"t{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"{text}, {item.upper()}. {text}"), (2, item), (3, None), (4, text)], "doc_id long, text string")
    kept = decontamination.remove_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert rows(kept) == Counter([(1, f"{text}, . {text}"), (3, None), (4, text)])


def shingles(text):
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(windows(own, min(5, len(own)))) if own else set()


def expected_groups(texts):
    sets = [shingles(t) for _, t in texts]
    group = {d: d for d, _ in texts}
    linked = [(texts[i][0], texts[j][0]) for i in range(len(texts)) for j in range(i) if None not in (texts[i][0], texts[j][0])
              and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return Counter((d, len(s), group[d]) for (d, _), s in zip(texts, sets))


def test_groups_of_near_copies(spark, docs):
    # Chains and borderline pairs of every size, made up for the test.
    texts = [tuple(r) for r in docs.collect()]
    for size in (5, 6, 8, 9, 10, 12, 13, 14, 15, 16, 17, 18, 19, 24, 31, 33, 50, 64, 100, 127, 130, 300):
        for step in range(4):
            changed = max(1, (size - 4) // 45)
            own = [f"s{size}x{i}" for i in range(size)]
            for k in range(changed * step):
                own[(k * 37) % size] += "!"
            texts.append((1000 * size + step, " ".join(own)))
            texts.append((1000 * size + 10 + step, " ".join(f"s{size}y{i}" for i in range(size + step * (size // 11)))))
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert rows(jaccard_groups.similar_groups(frame)) == expected_groups(texts)


def test_groups_of_the_tables(spark, small):
    frame = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    assert rows(jaccard_groups.similar_groups(frame)) == expected_groups([tuple(r) for r in frame.collect()])


def test_a_large_family_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_groups, "FAMILY_PART", 7)
    texts = [(i, " ".join(f"f{k}" if k != i else "other" for k in range(70))) for i in range(60)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert rows(jaccard_groups.similar_groups(frame)) == expected_groups(texts)


def test_near_copies_among_common_passages(spark):
    chance = random.Random(5)
    passages = [[f"w{chance.randrange(5000)}" for _ in range(25)] for _ in range(30)]
    texts = [sum(chance.sample(passages, 3), []) for _ in range(1500)]
    texts += [[*text[:40], "changed", *text[41:]] for text in chance.sample(texts, 300)]
    docs = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = jaccard_groups.similar_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows(found) == Counter(expected_groups(docs))


def test_short_pairs_behind_shared_phrases(spark):
    # A short text, the same with three words more, and two smaller ids that quote a phrase from both.
    chance, texts, expected = random.Random(9), [], Counter()
    for case in range(8000):
        own = [f"c{case}w{i}" for i in range(19)]
        for place in range(2):
            first = 7 * place
            quoting = own[first : first + 9] + [f"c{case}q{place}w{i}" for i in range(8)]
            texts.append((10 * case + place, " ".join(quoting)))
        texts += [(10 * case + 2, " ".join(own[:16])), (10 * case + 3, " ".join(own))]
        expected += expected_groups(texts[-4:])
    assert rows(jaccard_groups.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"))) == expected


def test_one_document_of_each_group_stays(spark, docs):
    texts = {tuple(r) for r in docs.collect()}
    smallest = {d for d, _, component in expected_groups([tuple(r) for r in docs.collect()]) if d == component}
    assert rows(jaccard_groups.one_of_each_group(docs)) == Counter(t for t in texts if t[0] in smallest)


def test_rows_that_repeat_an_id_stay_once_for_each_text(spark):
    texts = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words"), (2, "a b c d e f"), (None, "x y"), (None, "x y"), (None, None), (3, None), (3, None), (4, "z")]
    docs = spark.createDataFrame([(*t, 0, 7) for t in texts], "doc_id long, text string, n int, dropped_id int")
    left = jaccard_groups.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert rows(left) == Counter({(*t, 0, 7): 1 for t in set(texts) if t[0] != 2})


def expected_quality(text):
    text = text or ""
    own, lines = words(text), [x for x in text.split("\n") if words(x)]
    places = defaultdict(list)
    for i, w in enumerate(windows(own, 8)):
        places[w].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def check_quality(docs):
    measures = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    result = source_quality.judge_documents(docs)
    assert rows(result.select("doc_id", *measures)) == Counter((d, *expected_quality(t)) for d, t in docs.select("doc_id", "text").collect())
    assert result.where("kept and base_failed").isEmpty()


def test_document_measures(spark, docs, small):
    check_quality(docs.selectExpr("*", "if(doc_id > 9, null, 'a') AS source"))
    check_quality(spark.createDataFrame([(1, "#a\n#a\n\n \n b #a\n#a", "x"), (2, "|<>&" * 3, None)], "doc_id long, text string, source string"))
    check_quality(spark.read.parquet(f"{small}/documents.parquet"))


def test_bad_sources_go_with_all_their_documents(spark):
    good = " ".join(f"g{i}" for i in range(50))
    texts = [(i, "short", "bad") for i in range(40)] + [(100 + s * 50 + i, good, f"s{s}") for s in range(9) for i in range(30)]
    texts += [(1000, good, "bad"), (1001, good, None), (1002, "short", "once"), (1003, good, "once")]
    judged = source_quality.judge_documents(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    kept = {r["doc_id"]: r["kept"] for r in judged.collect()}
    assert not kept[1000] and kept[1001] and not kept[1002] and kept[1003] and all(kept[100 + s * 50 + i] for s in range(9) for i in range(30))


def test_sources_of_symbols_or_repeated_lines_go(spark):
    good = " ".join(f"g{i}" for i in range(50))
    symbols = " ".join(f"s{i}$$" for i in range(50))  # made up, as are the lines below
    lines = "\n".join(f"Read more\nnews {i} of {i}" for i in range(20))
    texts = [(s * 100 + i, text, f"s{s}") for s, text in enumerate([symbols, lines] + [good] * 8) for i in range(40)]
    texts += [(2000, good, "s0"), (2001, good, "s1"), (2002, symbols, "s5"), (2003, lines, None), (2004, f"Title\n{good}\nTitle", "s5")]
    judged = source_quality.judge_documents(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    assert judged.where("base_failed").isEmpty()
    assert {r["doc_id"] for r in judged.where("kept").collect()} == {s * 100 + i for s in range(2, 10) for i in range(40)} | {2004}


def test_small_sources_are_judged_by_the_rest(spark):
    # Made-up sources of one or a few documents that fail by chance, four in ten: none is worse than the others.
    seeded = random.Random(5)
    sizes = [(f"small {i}", 1 + i % 3) for i in range(600)] + [("unlucky", 7)]
    texts = lambda source, n: [source == "unlucky" and at < 6 or source != "unlucky" and seeded.random() < 0.4 for at in range(n)]
    rows = [(source, short, False, False, False) for source, n in sizes for short in texts(source, n)]
    judged = spark.createDataFrame(rows, "source string, too_short boolean, repetitive boolean, symbols boolean, same_lines boolean")
    assert source_quality.failing_sources(judged).count() == 0
    # Where large sources are either good or bad, a bad one goes.
    rows = [(f"large {i}", i % 4 == 0 and at < 45, False, False, False) for i in range(20) for at in range(50)]
    judged = spark.createDataFrame(rows, judged.schema)
    assert {r[0] for r in source_quality.failing_sources(judged).collect()} == {f"large {i}" for i in range(0, 20, 4)}


def test_a_common_window_is_spread_by_document(spark, monkeypatch):
    # Made-up documents that all hold one passage.
    passage = " ".join(f"shared{i}" for i in range(13))
    docs = spark.createDataFrame([(i, f"own{i} {passage} end{i}") for i in range(2000)], "doc_id long, text string").coalesce(1)
    sent = {}

    def keep(docs, start, receive, schema):
        batch = docs.toArrow().combine_chunks().to_batches()[0]
        for part, _, _, ids, _ in start()(batch, 8):
            sent[part] = sent.get(part, 0) + len(ids) // 8
        raise StopIteration

    monkeypatch.setattr(repeated_passages, "exchange", keep)
    try:
        repeated_passages.repeated_windows(docs, 13)
    except StopIteration:
        pass
    # Every document also sends its two windows of its own.
    assert max(sent.values()) < 2 * sorted(sent.values())[len(sent) // 2]


def test_white_space():
    assert [c for c in range(256) if WHITE_SPACE[c]] == [9, 10, 11, 12, 13, 32]
