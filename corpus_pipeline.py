"""From raw documents to a training mix, stage by stage.

Each stage works on all that the one before kept, and its result is written and
read back, so a failed run can be followed to the stage where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import benchmark_leaks, exact_copies, language, mixture, near_copies
from dockpulse.llm.columns import stage
from dockpulse.sources.tables import new_run_dir, read_input


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose id is not in ``gone``; those without an id stay."""
    return docs.join(gone.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, such as those without a letter."""
    return language.with_known_language(docs, language.fit(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact_copies.exact_copies(docs, new_run_dir(spark, "copies")).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    groups = near_copies.near_copies(docs, new_run_dir(spark, "near-copies"))
    return _without(docs, groups.where("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, benchmark_leaks.find_leaks(docs, read_input(spark, sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with ``repeats``: how often training sees each.

    Documents are drawn by their ids, so those without one are neither counted nor
    taken, and rows with the same id are taken alike. A column that is already
    called ``repeats`` gives way.
    """
    docs = docs.where("doc_id is not null").drop("repeats")
    mix = mixture.mix_sources(docs, new_run_dir(spark, "mix")).groupBy("doc_id").agg(F.max("repeats").alias("repeats"))
    return docs.join(mix.where("repeats > 0").hint("shuffle_hash"), "doc_id").select(*docs.columns, "repeats")


STAGES = [
    ("languages", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the mix."""
    docs, run_dir = read_input(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, function) in enumerate(STAGES, start=1):
        docs = stage(function(spark, docs, sf_dir), run_dir, f"stage-{number}")
    return docs
