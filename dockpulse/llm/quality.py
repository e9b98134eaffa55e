"""Quality by importance: how much likelier a text is among good texts than in the corpus.

Two simple generative models count hashed words and word pairs, one over texts
labelled as good, one over the whole corpus. The ratio of the two is the weight of
a text, and adding Gumbel noise to its logarithm before taking the largest draws a
sample in which texts appear in proportion to their weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import grams
from dockpulse.llm.columns import stage, whole_text

SLOTS = 1 << 14
#: At most this many labelled texts teach the model of good texts.
TARGET_SAMPLE = 20_000
#: Weights are those of a text of this many n-grams, so that length alone decides nothing.
TYPICAL_GRAMS = 200

#: Everything but ASCII digits, letters and non-ASCII bytes ends a word.
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[48:58] = _BREAKS[65:91] = _BREAKS[97:123] = _BREAKS[128:] = False


def _slots(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per piece: first row, number of rows, and slot and row of each word and word pair."""
    for first, data, bounds in grams.pieces(texts):
        low = grams.LOWER[data]
        starts, ends, rows = grams.words(low, bounds, _BREAKS)
        hashes = grams.stretch(grams.prefix_hashes(low), starts, ends)
        pairs, pair_rows = grams.word_grams(hashes, rows, 2)
        slots = np.concatenate([hashes, pairs]) % np.uint64(SLOTS)
        yield first, len(bounds) - 1, slots.astype(np.int64), np.concatenate([rows, pair_rows])


def _counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each slot occurs in the good texts and in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, SLOTS), dtype=np.int64)
        for batch in batches:
            good = batch["is_target"].to_numpy(zero_copy_only=False).astype(bool)
            for first, n, slots, rows in _slots(batch["text"]):
                sums[1] += np.bincount(slots, minlength=SLOTS)
                sums[0] += np.bincount(slots[good[first:first + n][rows]], minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), pa.array(sums[0]), pa.array(sums[1])],
                                         ["slot", "good", "every"])

    table = np.zeros((2, SLOTS))
    # A table of fixed size, whatever the corpus.
    for row in (docs.mapInArrow(count, "slot long, good long, every long")
                .groupBy("slot").agg(F.sum("good").alias("good"), F.sum("every").alias("every")).collect()):
        table[:, row["slot"]] = row["good"], row["every"]
    return table[0], table[1]


def importance(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``log_ratio``, above 0 where a text resembles the good ones.

    Good are the texts labelled with quality 1 and not as toxic, at most 20,000 of
    them by a hash of the id. Null and empty texts, and every text if none is
    labelled as good, have the ratio 0.
    """
    good = (labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id")).limit(TARGET_SAMPLE).withColumn("is_target", F.lit(True)))
    texts = docs.select("doc_id", whole_text(F.col("text")).alias("text"))
    marked = texts.join(F.broadcast(good), "doc_id", "left").select(
        "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    target, every = _counts(marked)
    usual = (every + 1) / (every.sum() + SLOTS)
    # Slots seldom seen in good texts fall back on how usual they are, which makes the ratio 1.
    ratio = np.log((target + SLOTS * usual) / (target.sum() + SLOTS)) - np.log(usual)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, slots, rows in _slots(batch["text"]):
                total = np.bincount(rows, weights=ratio[slots], minlength=n)
                mean = total / np.maximum(np.bincount(rows, minlength=n), 1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, n), pa.array(mean * TYPICAL_GRAMS)],
                                                 ["doc_id", "log_ratio"])

    return texts.mapInArrow(weigh, "doc_id long, log_ratio double")


def largest(rows: DataFrame, column: str, share: float) -> float:
    """The value that the given share of rows reach, by counting in ever finer bins."""
    lo, hi, n = rows.agg(F.min(column), F.max(column), F.count(F.lit(1))).first()
    wanted = round(share * n)
    while n and hi > lo:
        width = (hi - lo) / 1024
        at = F.least(F.floor((F.col(column) - lo) / width), F.lit(1023))
        bins = (rows.where(F.col(column).between(lo, hi)).groupBy(at.alias("at"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"))
                .orderBy(F.desc("at")).collect())
        for row in bins:
            if row["n"] >= wanted:
                lo, hi = row["lo"], row["hi"]
                break
            wanted -= row["n"]
    return lo if n else 0.0


def resample(docs: DataFrame, labels: DataFrame, run_dir: str, share: float = 0.5, seed: int = 0) -> DataFrame:
    """Draw a share of the corpus by importance (Gumbel top-k).

    Returns every document with ``doc_id``, ``log_ratio``, ``score`` (0 to 1) and
    ``is_sampled``. The draw depends on the id and the seed only, and documents
    that tie with the last one drawn are drawn too.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    rows = stage(importance(docs, labels).withColumn(
        "key", F.col("log_ratio") - F.log(-F.log(uniform))), run_dir, "weights")
    least = largest(rows, "key", share)
    return rows.select("doc_id", "log_ratio", (1 / (1 + F.exp(-F.col("log_ratio")))).alias("score"),
                       (F.col("key") >= least).alias("is_sampled"))
