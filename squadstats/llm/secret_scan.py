"""Finding secrets in text: by the form they are written in, and by looking random.

Two Markov models of characters, one of random strings and one of ordinary identifiers, say how
likely each long token is.  The logarithm of their ratio, added up over the token, decides.  Only
letters and digits next to each other count, in either case, so paths, hyphens and capitals within
a name don't make it look random.
Everything runs as Spark expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_columns import unwrapped, wrapped

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LEAST_VALUE = 8
KINDS = "assign", "access", "hex", "random"
#: Tokens that the models judge, and shorter ones of the same kind to learn from.
TOKEN, LEARNED = (r"[A-Za-z0-9+/_-]{%d,}" % length for length in (20, 6))
CHARACTERS = "0123456789abcdefghijklmnopqrstuvwxyz"
#: Share of pairs that either model leaves to chance, so that names in a language it hasn't seen pass.
CHANCE = 0.2
#: Texts that the models are trained on, about.
SAMPLE = 5000
#: Log-likelihood ratio from which a token is a secret: odds of one in 20,000 against.
LEAST_RATIO = 10.0
REDACTED = "[secret]"
#: Tokens have characters from + to z; a pair's ratio stands at CODES * first + second from there.
FIRST, CODES = 43, 80


def spans(text: Column, pattern: str, kind: int, found: Column) -> Column:
    """Start, kind and end of each match of ``pattern``; ``found`` holds the matches."""
    gaps = F.split(text, pattern, -1)
    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.when(F.size(found) > 0, F.aggregate(pairs, begin, step)["spans"]).otherwise(none)


def matches(pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), F.lit(group))


def train(docs: DataFrame, sample: int = SAMPLE) -> list[float]:
    """Log-likelihood ratio of each pair of characters.

    The samples label themselves: values found by form are random strings; tokens of six characters
    or more, in texts without such values, are ordinary identifiers.  Without samples of a kind, all
    its pairs are equally likely.  About ``sample`` texts are
    read, chosen by a hash of doc_id.
    """
    total = docs.select("doc_id").count()
    texts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < int(min(1, sample / max(total, 1)) * 2**31))
    values = F.concat(F.filter(matches(ASSIGN, 2), lambda x: F.length(x) >= 2 * LEAST_VALUE), matches(ACCESS), matches(HEX))
    labelled = texts.select(values.alias("values"), matches(LEARNED).alias("words")).select(
        (F.size("values") > 0).alias("random"), F.explode(F.when(F.size("values") > 0, F.col("values")).otherwise(F.col("words"))).alias("token")).withColumn("token", F.lower("token"))
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, 2)))
    counts = labelled.select("random", pair.alias("pair")).groupBy("random", "pair").agg(F.count("*").alias("n")).collect()
    ratios = [0.0] * CODES**2
    for sign, random in ((1, True), (-1, False)):
        pairs = {r["pair"]: r["n"] for r in counts if r["random"] == random}
        for one in CHARACTERS:
            seen = sum(pairs.get(one + other, 0) for other in CHARACTERS)
            for other in CHARACTERS:
                even = 1 / len(CHARACTERS)
                learned = pairs.get(one + other, 0) / seen if seen else even
                ratios[CODES * (ord(one) - FIRST) + ord(other) - FIRST] += sign * log((1 - CHANCE) * learned + CHANCE * even)
    return ratios


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` (text and any others) with ``secrets``: start, kind (an index into KINDS) and end of each, in order.

    Places count characters from 0; ends are exclusive.  ``assign`` is a value of eight or more
    characters set to a password, token or the like; ``access``, an access key id; ``hex``, 32 or
    more hexadecimal digits; ``random``, another token that the models take for random.  A null text
    has none.  An input column named ``secrets`` is replaced.
    """
    whole = docs.select(F.struct(*[c for c in docs.columns if c.lower() != "secrets"]).alias("row"), F.col("text").cast("string").alias("text"))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    code = lambda token, at: F.ascii(F.substring(token, at, 1)) - FIRST
    ratio = lambda token: F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda sum_, i: sum_ + F.get(table, CODES * code(F.lower(token), i) + code(F.lower(token), i + 1)))
    read = whole.select("row", "text", matches(ASSIGN).alias("_assign"), matches(ACCESS).alias("_access"), matches(HEX).alias("_hex"), matches(TOKEN).alias("_token"))
    assigned = F.zip_with(
        spans(F.col("text"), ASSIGN, 0, F.col("_assign")), F.when(F.size("_assign") > 0, matches(ASSIGN, 2)).otherwise(F.array().cast("array<string>")),
        lambda span, value: F.when(F.length(value) >= LEAST_VALUE, span))
    located = read.select(
        "row", "text",
        F.filter(assigned, lambda s: s.isNotNull()).alias("_assign"),
        spans(F.col("text"), ACCESS, 1, F.col("_access")).alias("_access"),
        spans(F.col("text"), HEX, 2, F.col("_hex")).alias("_hex"),
        F.when(F.exists("_token", lambda t: ratio(t) >= LEAST_RATIO), spans(F.col("text"), TOKEN, 3, F.col("_token"))).alias("_random"),
    )
    by_form = located.select("row", "text", F.concat("_assign", "_access", "_hex").alias("_formed"), "_random")
    apart = lambda s: ~F.exists("_formed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
    looks_random = lambda s: ratio(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])) >= LEAST_RATIO
    added = F.when(F.col("_random").isNotNull(), F.filter("_random", lambda s: apart(s) & looks_random(s))).otherwise(F.slice("_formed", 1, 0))
    return by_form.select("row.*", F.coalesce(F.sort_array(F.concat("_formed", added)), F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("secrets"))


def redact_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[secret]``."""
    found = find_secrets(wrapped(docs), ratios)
    begin = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["text"], F.substring(F.col("text"), state["end"] + 1, span["start"] - state["end"]), F.lit(REDACTED))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), F.when(span["start"] >= state["end"], fresh).otherwise(state["text"]).alias("text"))

    cut = lambda state: F.concat(state["text"], F.substring(F.col("text"), state["end"] + 1, F.length("text")))
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", begin, step, cut)).otherwise(F.col("text"))
    return unwrapped(found.withColumn("text", clean), docs)
