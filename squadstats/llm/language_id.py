"""Language identification with bit-sliced Bloom filters of character n-grams.

One table holds the filters of 64 languages: bit l of a slot belongs to language l.  Looking up
an n-gram takes the slots its hashes name and keeps the bits they share: the languages that have
it.  More languages have more tables.  A text's language is the one whose bit is set for most of its n-grams, less those that
its filter lets through by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.outputs import checkpoint
from .text_columns import add_columns, free_name, share, slices, text_bytes

UNDETERMINED = "und"
#: Texts of each language that the filters are learned from, about.
SAMPLE = 1500
SLOT_BITS = 20
#: Languages in a table.
WORD_BITS = 64
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)
#: A language has an n-gram if it is this frequent there, against where it is most frequent.
LEAST_SHARE = 0.2
#: A text is in a language if its score is at least this part of what the language's own texts have in the middle.
LEAST_OF_OWN = 0.75
#: For each byte: ASCII letters in lower case, a blank for all else in ASCII, others as they are.
PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four bytes at each place of the texts in lower case, and the places where texts start.
    Places with two blanks in a row, or where the next text begins, hold 0.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.string())))
    data = np.append(PLAIN[data], np.full(3, 32, np.uint8)).astype(np.uint32)
    blank = data == 32
    double = np.append(blank[1:] & blank[:-1], True)
    count = len(data) - 3
    found = data[:count] | data[1 : count + 1] << 8 | data[2 : count + 2] << 16 | data[3 : count + 3] << 24
    found[double[:count] | double[1 : count + 1] | double[2 : count + 2]] = 0
    for back in range(1, 4):
        found[np.maximum(bounds[1:] - back, 0)[bounds[1:] >= back]] = 0
    return found, bounds


def slots_of(found: np.ndarray) -> list[np.ndarray]:
    """The slots that n-grams have in the table of filters."""
    return [found.astype(np.uint32) * np.uint32(m) >> np.uint32(32 - SLOT_BITS) for m in MULTIPLIERS]


class LanguageFilters:
    """The filters of all languages: ``slots`` has a row for every 64, with a bit for each in each slot.

    ``least`` has the least score of a text in each language.
    """

    def __init__(self, languages: list[str], slots: np.ndarray) -> None:
        self.languages = languages
        self.least = np.zeros(len(languages))
        self.sizes = [min(WORD_BITS, len(languages) - first) for first in range(0, len(languages), WORD_BITS)]
        self.slots = [table.astype(np.min_scalar_type((1 << size) - 1)) for table, size in zip(slots, self.sizes)]
        filled = [np.mean(bit) for table, size in zip(self.slots, self.sizes) for bit in bits_of(table, size)]
        #: Chance that a filter has an n-gram which its language lacks.
        self.false_rates = np.array(filled) ** len(MULTIPLIERS)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the share of its n-grams that the language has."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best, score, _ = self.compare(texts)
        return [self.languages[b] for b in best.tolist()], score

    def known(self, texts: pa.Array) -> np.ndarray:
        """Is each text in one of the languages?  The score of a text with n n-grams may be less
        by two standard errors, 1 / sqrt(n) at most; one without n-grams is too short to tell and counts as known.
        """
        if not self.languages:
            return np.zeros(len(texts), bool)
        best, score, totals = self.compare(texts)
        return (totals == 0) | (score + 1 / np.sqrt(np.maximum(totals, 1)) >= self.least[best])

    def compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each text's language, the text's score there and its number of n-grams."""
        found, bounds = grams(texts)
        one, other = slots_of(found)
        totals = between(found != 0, bounds)
        counts = []
        for table, size in zip(self.slots, self.sizes):
            present = table[one] & table[other]
            present[found == 0] = 0
            counts += [between(bit, bounds) for bit in bits_of(present, size)]
        chance = self.false_rates[:, None]
        true = np.clip((np.array(counts) - totals * chance) / (1 - chance), 0, None)
        best = true.argmax(axis=0)
        return best, np.clip(true.max(axis=0) / np.maximum(totals, 1), 0, 1), totals


def bits_of(values: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """The lowest bit of all values, then the next, ``count`` in all."""
    return ((values >> values.dtype.type(b)) & values.dtype.type(1) for b in range(count))


def between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def gram_counts(texts: DataFrame) -> DataFrame:
    """(language, gram, n): how often the texts (language, text) of each language have each n-gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for language in pc.unique(part.column("language")).to_pylist():
                    own = part.filter(pc.equal(part.column("language"), language))
                    found = grams(own.column("text"))[0]
                    kinds, counts = np.unique(found[found != 0], return_counts=True)
                    columns = [pa.array(np.full(len(kinds), language, np.int32)), pa.array(kinds.astype(np.int64)), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, names=["language", "gram", "n"])

    return texts.mapInArrow(run, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))


def filled_slots(known: DataFrame) -> DataFrame:
    """(slot, table, languages): the slots of the n-grams of ``known`` (gram, table, languages), with the bits of all languages there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot in slots_of(batch.column("gram").to_numpy()):
                columns = [pa.array(slot.astype(np.int64)), batch.column("table"), batch.column("languages")]
                yield pa.RecordBatch.from_arrays(columns, names=["slot", "table", "languages"])

    return known.mapInArrow(run, "slot long, table int, languages long").groupBy("slot", "table").agg(F.bit_or("languages").alias("languages"))


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilters:
    """Filters for each value of ``lang`` in ``labelled`` (doc_id, text, lang), learned from about
    ``sample`` texts of each.  Rows are chosen by a hash of doc_id; those with a null are left out.

    N-grams are counted and compared where the texts are.  The driver gets the filled slots, a
    million at most for every 64 languages, however long the texts.  The least score of each language follows from
    the scores of the texts it was learned from.
    """
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    tables = -(-len(languages) // WORD_BITS)
    slots = np.zeros((tables, 1 << SLOT_BITS), np.uint64)
    if not languages:
        return LanguageFilters(languages, slots)
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1, sample / n) * 2**31))])
    places = F.create_map(*[F.lit(x) for place, lang in enumerate(languages) for x in (lang, place)])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < rates[F.col("lang")])
    counts = checkpoint(gram_counts(chosen.select(places[F.col("lang")].alias("language"), F.col("text").cast("string").alias("text"))))
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))  # a row for each language
    frequency = F.struct((F.col("n") / F.col("total")).alias("share"), "language")
    shares = counts.join(totals, "language").groupBy("gram").agg(F.collect_list(frequency).alias("shares"))
    least = LEAST_SHARE * F.array_max("shares")["share"]
    frequent = F.filter("shares", lambda x: x["share"] >= least)
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), x["language"] % WORD_BITS)
    in_table = lambda x, table: x["language"].between(table * WORD_BITS, (table + 1) * WORD_BITS - 1)
    merge = lambda table: lambda all_, x: F.when(in_table(x, table), all_.bitwiseOR(bit(x))).otherwise(all_)
    bits = F.array(*[F.aggregate(frequent, F.lit(0).cast("long"), merge(table)) for table in range(tables)])
    filled = filled_slots(shares.select("gram", F.posexplode(bits).alias("table", "languages")).where("languages != 0")).toArrow()
    slots[filled.column("table").to_numpy(), filled.column("slot").to_numpy()] = filled.column("languages").to_numpy().view(np.uint64)
    filters = LanguageFilters(languages, slots)
    scored = identify_languages(chosen.select("lang", "text"), filters).where("lang = lang_pred").groupBy("lang")
    own = {r["lang"]: r["own"] for r in scored.agg(F.percentile_approx("score", 0.5).alias("own")).collect()}
    filters.least = np.array([LEAST_OF_OWN * own.get(lang, 1.0) for lang in languages])
    return filters


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` (text and any others) with ``lang_pred`` and ``score``, in place of input columns of those names.

    ``score`` is the share of the text's n-grams that the language has.  A text that is null or
    has no letter gets ``und`` and 0; one whose n-grams no language has, the language most learned from.
    """
    shared = share(docs, filters)

    def start():
        known = shared()

        def predict(part: pa.RecordBatch) -> list[pa.Array]:
            languages, score = known.predict(part.column("text"))
            return [pa.array(languages, pa.string()), pa.array(score)]

        return predict

    found = add_columns(docs, "lang_pred string, score double", start)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(lettered, F.col("score")).otherwise(0.0),
    })


def in_known_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` without texts that have no letter or are in none of the languages."""
    shared = share(docs, filters)

    def start():
        known = shared().known
        return lambda part: [pa.array(known(part.column("text")))]

    verdict = free_name(docs, "known")
    found = add_columns(docs, f"{verdict} boolean", start)
    return found.where(F.col(verdict) & F.col("text").rlike(r"\p{L}")).select(*docs.columns)
