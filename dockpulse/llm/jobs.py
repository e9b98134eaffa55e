"""The corpus operators applied to a folder of Parquet tables (``<root>/documents.parquet``, ...)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import (benchmark_leaks, chat, exact_copies, hard_negatives, language, license_scan, mixture,
                           near_copies, quality, repeated_lines, repeated_passages, source_divergence, token_files)
from dockpulse.sources.tables import new_run_dir, read_input


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds of them."""
    docs = read_input(spark, root, "documents")
    model = language.fit(docs.where(~language.held_out()))
    return language.identify(docs, model).withColumn("held_out", language.held_out())


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.license_summary(license_scan.scan_licenses(read_input(spark, root, "documents")))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once lines that many share are dropped, as a digest."""
    left = repeated_lines.drop_repeated_lines(read_input(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: nine tenths of its three-word shingles shared."""
    return near_copies.near_copies(read_input(spark, root, "documents"), new_run_dir(spark, "near-copies"),
                                   n_words=3, percent=90)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are cut out, as a digest."""
    left = repeated_passages.drop_repeated_passages(read_input(spark, root, "documents"), new_run_dir(spark, "passages"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def training_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every logged dialogue once, in the layout of chat training data."""
    return chat.render_conversations(read_input(spark, root, "conversations"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix with weighted sources."""
    mix = mixture.mix_sources(read_input(spark, root, "documents"), new_run_dir(spark, "mix"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    copies = exact_copies.exact_copies(read_input(spark, root, "documents"), new_run_dir(spark, "copies"))
    return copies.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return benchmark_leaks.find_leaks(read_input(spark, root, "documents"), read_input(spark, root, "benchmark"))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality and whether it enters the sample."""
    return quality.resample(read_input(spark, root, "documents"), read_input(spark, root, "labels"),
                            new_run_dir(spark, "quality"))


def token_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, and list where each document lies, with a checksum of its ids."""
    folder = new_run_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_input(spark, root, "documents"), folder, tokenizer, end_id=2, space_splits=True)
    return token_files.with_checksum(token_files.read_token_files(spark, folder))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in wording, and by which terms."""
    return source_divergence.source_divergence(read_input(spark, root, "documents"), new_run_dir(spark, "divergence"))


def training_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for one vector in a hundred, with some labels moved on by one to stand for label noise."""
    vectors = hard_negatives.usable_vectors(read_input(spark, root, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0,
                                         new_run_dir(spark, "negatives"))
