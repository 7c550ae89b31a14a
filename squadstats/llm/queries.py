"""The operators applied to a folder of tables: ``documents``, ``benchmark``, ``pages`` and ``conversations``.

Each function takes a session and the folder.  Long texts are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    chat, decontamination, exact_copies, jaccard_groups, language_id, lexical_search, main_text, repeated_passages, secret_scan, segmentation,
    source_divergence, source_quality, token_counts,
)

PIECE_MODEL = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, by doc_id; languages are learned from the others."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of each document into pieces, and whether they give back its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = segmentation.sample_pieces(docs, tokenizer_file(PIECE_MODEL))
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    decoded = segmentation.join_pieces(encoded, tokenizer_file(PIECE_MODEL))
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", restored.alias("restored"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words are in passages of benchmark items, and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, read_table(spark, folder, "benchmark"))
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Each of ``conversations`` (conv_id, turn, role, text), formatted and read back."""
    formatted = chat.format_conversations(chat.turns_as_replies(conversations))
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_trained(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = repeated_passages.remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    filters = language_id.learn_languages(docs.where(~held_out()))
    found = language_id.identify_languages(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, and whether it and its source are good enough."""
    return source_quality.judge_documents(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each kind, and where."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs.select("doc_id", "text"), secret_scan.train(docs))
    names = F.array(*map(F.lit, secret_scan.KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    by_form = F.filter("secrets", lambda s: s["kind"] != secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(by_form), 256).alias("base_sha256"), written("secrets").alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's length in bytes and in greedily matched tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(RANK_FILE)).select("doc_id", "n_bytes", "n_tokens")


def similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies."""
    return jaccard_groups.similar_groups(read_table(spark, folder, "documents").select("doc_id", "text"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_copies_marked(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text, and how many the group has."""
    marked = exact_copies.mark_copies(read_table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary is from other sources', and which terms set it apart."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))
