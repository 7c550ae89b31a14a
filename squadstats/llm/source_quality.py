"""Quality rules for documents and for the sources they come from.

Each document is measured and judged by fixed rules.  How often a source's documents fail is
shrunk toward the rate of all sources by an empirical beta prior, so a few bad documents don't
condemn a small source; documents of a source that fails too often go with it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.outputs import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of a document's words, or of its lines
#: A source goes when this share of its documents is expected to fail a rule.
MOST_FAILING = 0.6
#: The prior is worth this many documents at least and at most, however much the sources differ.
PRIOR_WORTH = 2.0, 1000.0
BASE_RULES = "too_short", "repetitive"
RULES = *BASE_RULES, "symbols", "same_lines"


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source and the measures of each text."""
    texts = docs.select("doc_id", "source", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    read = texts.select(
        "doc_id", "source",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    places = F.sequence(F.lit(1), F.size("words") - WINDOW + 1)
    windows = F.transform(places, lambda at: F.struct(F.xxhash64(F.slice("words", at, WINDOW)).alias("window"), at.alias("at")))
    ordered = read.select(
        "doc_id", "source", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, F.sort_array(windows)).alias("windows"),
    )
    # Sorted, equal windows are neighbours.
    repeated = F.filter("windows", lambda x, i: x["window"].eqNullSafe(F.get("windows", i - 1)["window"]) | x["window"].eqNullSafe(F.get("windows", i + 1)["window"]))
    found = ordered.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["at"]))).drop("windows")
    fresh = F.transform("starts", lambda at, i: F.coalesce(F.least(at - F.get("starts", i - 1), F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(fresh, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("starts")


def shrunk(failed: Column, n: Column, mean: float, worth: float) -> Column:
    """Expected failing rate: that of ``n`` documents and of a prior worth ``worth`` documents."""
    return (failed + mean * worth) / (n + worth)


def prior_worth(mean: float, variance: float | None, chance: float | None) -> float:
    """How many documents the prior is worth, from the mean and variance of the sources' rates and the
    mean of 1/n over sources of n documents.

    If sources truly differ by a share of mean * (1 - mean), their rates vary by
    mean * (1 - mean) * (chance + share * (1 - chance)).
    """
    least, most = PRIOR_WORTH
    if not variance or chance >= 1 or not 0 < mean < 1:
        return most
    share = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
    return most if share <= 0 else min(max(1 / share - 1, least), most)


def failing_sources(judged: DataFrame) -> DataFrame:
    """Sources (failing_source) with a rule that too many of their documents are expected to fail.

    The prior of each rule has the mean of the sources' own rates, and their variance less what
    chance adds to it: the rate of a source with few documents says little about the source.
    """
    counts = judged.where("source is not null").groupBy("source").agg(F.count("*").alias("n"), *[F.count_if(rule).alias(rule) for rule in RULES])
    rates = [F.col(rule) / F.col("n") for rule in RULES]
    measures = [f(rate).alias(f"{kind}_{rule}") for rule, rate in zip(RULES, rates) for kind, f in (("mean", F.avg), ("variance", F.var_samp))]
    spread = counts.agg(F.avg(1 / F.col("n")).alias("chance"), *measures).first()
    fails = F.lit(False)
    for rule in RULES:
        mean = spread[f"mean_{rule}"] or 0.0
        worth = prior_worth(mean, spread[f"variance_{rule}"], spread["chance"])
        fails |= shrunk(F.col(rule), F.col("n"), mean, worth) > MOST_FAILING
    return counts.where(fails).select(F.col("source").alias("failing_source"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """A row for each row of ``docs`` (doc_id, text, source): its measures, ``base_failed`` (it
    has under 20 words, or over 30 % of them repeat) and ``kept`` (neither it nor its source fails).
    A document also fails if it has more symbols than words, or if two or more lines, and over 30 %
    of all, equal earlier ones.

    ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` count over the whole text.
    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words``, words
    in runs of eight that the text has twice or more.  A null text is empty.  A document without a
    source is judged alone.
    """
    judged = checkpoint(measured(docs).withColumns({
        "too_short": F.col("n_words") < LEAST_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"),
        "symbols": F.col("n_symbols") > F.col("n_words"),
        "same_lines": (F.col("n_dup_lines") > 1) & (100 * F.col("n_dup_lines") > MOST_REPEATED * F.col("n_lines")),
    }))
    joined = judged.join(failing_sources(judged), F.col("source") == F.col("failing_source"), "left")
    base_failed, failed = (reduce(or_, map(F.col, rules)) for rules in (BASE_RULES, RULES))
    return joined.select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~failed & F.col("failing_source").isNull()).alias("kept"),
    )
