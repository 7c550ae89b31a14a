"""Preparing a corpus for training: stages that each read what the one before wrote.

``run(spark, folder)`` applies them to the ``documents`` of a folder of tables.  All but the last
return documents with the columns they came with; the last adds each document's pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadstats.llm import decontamination, jaccard_groups, language_id, secret_scan, segmentation
from squadstats.llm.queries import PIECE_MODEL, tokenizer_file
from squadstats.sources.outputs import fresh_folder, write_and_read
from squadstats.sources.tables import read_table


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, measured anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else docs


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages."""
    return language_id.in_known_languages(docs, language_id.learn_languages(docs))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_groups.one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return with_length(decontamination.remove_items(docs, read_table(spark, folder, "benchmark")))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets redacted."""
    return with_length(secret_scan.redact_secrets(docs, secret_scan.train(docs)))


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a sampled segmentation of each text."""
    return segmentation.sample_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("languages", known_languages),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("pieces", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages; each stage's result is written to the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, folder), fresh_folder(spark, name.replace(" ", "_")))
    return docs
