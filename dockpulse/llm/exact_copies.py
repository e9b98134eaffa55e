"""Exact copies of whole texts, found against stored snapshots of the corpus.

A corpus grows by batches, and what was stored once never changes. So each
snapshot keeps a table of its distinct digests in buckets, and one binary fuse
filter for each bucket. The digests of a new batch are screened by the filters;
only those that may be stored already are looked up in the exact buckets, where
the texts themselves are compared. Copies inside the new batch are grouped on
their own, so a text with very many copies is one row before any lookup.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import fuse_filter
from dockpulse.llm.columns import stage, whole_text

KEYS_PER_FILTER = 50_000


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of the text (``digest``), a null text as the empty one.

    A row that is repeated with its id counts as one document.
    """
    return docs.select("doc_id", F.unhex(F.sha2(whole_text(F.col("text")), 256)).alias("digest"))


def grouped(digested: DataFrame) -> DataFrame:
    """One row for each text: ``digest``, ``last_id``, ``n_docs`` and its lookup ``key``."""
    return (digested.groupBy("digest")
            .agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("n_docs"))
            .withColumn("key", F.xxhash64("digest")))


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One filter for each bucket of a snapshot's groups: ``bucket``, ``filter``."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": pdf["bucket"].iloc[:1],
                             "filter": [fuse_filter.build(pdf["key"].to_numpy())]})

    return (snapshot.select("key", _bucket(buckets)).groupBy("bucket")
            .applyInPandas(build, "bucket int, filter binary"))


def _bucket(buckets: int):
    return F.pmod("key", F.lit(buckets)).cast("int").alias("bucket")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The ``digest`` of incoming groups that the snapshot may hold already."""

    def probe(groups: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if groups.empty or stored.empty:
            return groups[["digest"]].iloc[:0]
        return groups.loc[fuse_filter.contains(stored["filter"].iloc[0], groups["key"].to_numpy()),
                          ["digest"]]

    return (incoming.select("digest", "key", _bucket(buckets)).groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInPandas(probe, "digest binary"))


def _differing(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Digests under which the stored and the incoming text are not the same bytes."""
    sides = shared.select("digest", F.explode(F.array("stored_id", "last_id")).alias("doc_id"))
    texts = docs.select("doc_id", F.encode(whole_text(F.col("text")), "UTF-8").alias("bytes"))
    # Only the short side is kept in memory; the texts stream past it unsorted.
    pair = texts.join(sides.distinct().hint("shuffle_hash"), "doc_id").groupBy("digest").agg(
        F.min("bytes").alias("least"), F.max("bytes").alias("most"))
    return pair.where("least <> most").select("digest")


def exact_copies(docs: DataFrame, run_dir: str) -> DataFrame:
    """Group equal texts; of each group the row with the largest ``doc_id`` stays.

    Half of the documents, chosen by a hash of the id, stand for the stored
    snapshot and the rest for the new batch. Returns for each document
    ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``. Null and
    empty texts are one group; a null id never stays where the group has another.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = stage(digests(docs).distinct().withColumn(
        "is_stored", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0), run_dir, "digests")
    snapshot = stage(grouped(rows.where("is_stored")), run_dir, "snapshot")
    incoming = stage(grouped(rows.where("not is_stored")), run_dir, "incoming")
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
                  snapshot.count() // KEYS_PER_FILTER)
    filters = stage(build_filters(snapshot, buckets), run_dir, "filters")
    stored = snapshot.select("digest", F.col("last_id").alias("stored_id"),
                             F.col("n_docs").alias("stored_docs"))
    shared = stage(screen(incoming, filters, buckets).join(incoming, "digest")
                   .join(stored, "digest"), run_dir, "shared")
    clash = _differing(docs, shared)
    merged = shared.join(clash, "digest", "left_anti").select(
        "digest", F.greatest("last_id", "stored_id").alias("keep_id"),
        (F.col("n_docs") + F.col("stored_docs")).alias("group_size"))
    inside = snapshot.select("digest", "last_id", "n_docs", F.lit(True).alias("is_stored")).unionAll(
        incoming.select("digest", "last_id", "n_docs", F.lit(False))).where("n_docs > 1")
    # A text that only one document has needs no lookup: the document stays by itself.
    own = inside.join(merged, "digest", "left_anti").select(
        "digest", "is_stored", F.col("last_id").alias("keep_id"), F.col("n_docs").alias("group_size"))
    both = merged.select("digest", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_stored"),
                         "keep_id", "group_size")
    return (rows.join(own.unionAll(both), ["digest", "is_stored"], "left")
            .select("doc_id", "digest", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
