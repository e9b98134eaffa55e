"""Hard negatives: rows of another label that score almost as high as a true match.

For each anchor, its best-scoring rows of the same label are its positives. For each positive,
the negatives are the best rows of other labels whose score lies within a set share of the
positive's score. Scores are inner products of integer vectors.

Most rows are ruled out by summaries. A vector is cut into segments, each kept as its mean and its
deviation from it. The products of two vectors' means, plus or minus the products of their
deviations, bound their score. One segment is tried first, then more and shorter ones on the rows
still open, and only what is left is scored exactly.

Anchors are a stated part of all rows, and each meets every row once, in blocks of bounded size.
A task holds one block of rows and one of anchors and returns a few rows for each anchor, so
neither a common label nor repeated vectors make a task larger.

Rows with a null id, label or vector, or with a component that is null or not finite, take no
part. Equal scores go to the smaller id. Rows that share an id count as separate rows, but none is
a positive or negative of its own id, and an anchor's id is used once. A missing component counts
as 0 where vectors differ in length. Scores are exact as long as they stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.columns import stage

ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 8192, 2048
#: Segments of a vector at each level of refinement.
SEGMENTS = (1, 4, 16)


def usable_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` of the rows that can be scored; components become ``floor(scale * x)``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector")))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` components, shorter ones filled up with 0."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(lists), width))
    found[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return found


def summaries(vectors: np.ndarray, n_segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that their products add up to parts of a score."""
    parts = np.array_split(vectors, min(n_segments, max(1, vectors.shape[1])), axis=1)
    means = np.stack([p.sum(axis=1) / np.sqrt(max(1, p.shape[1])) for p in parts], axis=1)
    squares = np.stack([np.einsum("ij,ij->i", p, p) for p in parts], axis=1)
    return means, np.sqrt(np.maximum(0, squares - means * means))


class _Rows:
    """A block of rows with the summaries of their segments."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels = [summaries(self.vectors, n) for n in SEGMENTS]
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))

    def best(self, open_rows: np.ndarray, anchor: np.ndarray, levels: list, k: int, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given rows with a score from ``low`` to ``high``, and their scores."""
        norm = np.sqrt(anchor @ anchor)
        for (means, deviations), (mean, deviation) in zip(self.levels, levels):
            if len(open_rows) <= k:
                break
            middle, spread = means[open_rows] @ mean, deviations[open_rows] @ deviation
            spread += 1e-9 * norm * self.norms[open_rows] + 1e-6  # for what floating point rounds off
            sure = (middle - spread)[(middle - spread >= low) & (middle + spread <= high)]
            least = max(low, np.partition(sure, -k)[-k]) if len(sure) >= k else low
            open_rows = open_rows[(middle + spread >= least) & (middle - spread <= high)]
        scores = self.vectors[open_rows] @ anchor
        fits = (scores >= low) & (scores <= high)
        open_rows, scores = open_rows[fits], scores[fits]
        first = np.argsort(-scores, kind="stable")[:k]  # rows lie in order of their ids
        return self.ids[open_rows[first]], scores[first]


def _searching(find: Callable[..., Iterator[tuple]], names: list[str]):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        own, other = (t["vector"].combine_chunks() for t in (anchors, rows))
        width = max(max(x.value_lengths().to_pylist()) for x in (own, other))
        block = _Rows(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(other, width))
        vectors = _matrix(own, width)
        levels = [summaries(vectors, n) for n in SEGMENTS]
        found = []
        for i, anchor in enumerate(anchors.drop_columns(["vector"]).to_pylist()):
            found += find(block, anchor, vectors[i], [(m[i], d[i]) for m, d in levels])
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*found) if found else [()] * len(names))})

    return search


def _positives(k: int):
    def find(block: _Rows, anchor: dict, vector: np.ndarray, levels: list) -> Iterator[tuple]:
        same = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]))
        for i, score in zip(*block.best(same, vector, levels, k, -np.inf, np.inf)):
            yield anchor["vec_id"], i, int(score)

    return find


def _negatives(k: int, percent: int):
    def find(block: _Rows, anchor: dict, vector: np.ndarray, levels: list) -> Iterator[tuple]:
        others = np.flatnonzero((block.labels != anchor["label"]) & (block.ids != anchor["vec_id"]))
        for high in sorted(set(anchor["scores"])):
            low = -(-percent * high // 100)
            for i, score in zip(*block.best(others, vector, levels, k, low, high)) if low <= high else ():
                yield anchor["vec_id"], high, i, int(score)

    return find


def _ranked(found: DataFrame, key: list[str], other: str, score: str, k: int) -> DataFrame:
    """The ``k`` best rows of each key. A block sends ``k`` at most, so few meet here."""
    best_first = Window.partitionBy(*key).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(best_first).cast("int")).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, run_dir: str, n_positives: int = 5, n_negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """Rows ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and an integer ``vector``; ``is_anchor`` picks the
    anchors. A negative's score is at least ``percent`` of the positive's, and not above it.
    """
    rows = stage(vectors, run_dir, "vectors")
    anchors = stage(rows.where(is_anchor).dropDuplicates(["vec_id"]), run_dir, "anchors")
    row_blocks = -(-rows.count() // ROWS_PER_BLOCK) or 1
    anchor_blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1
    key = ["row_block", "anchor_block"]

    def in_block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every_block(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = rows.withColumn("row_block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(row_blocks)).cast("int"))
    dealt = dealt.withColumn("anchor_block", every_block(anchor_blocks)).groupBy(*key)

    def search(askers: DataFrame, find, names: list[str]) -> DataFrame:
        asked = askers.withColumn("anchor_block", in_block(anchor_blocks)).withColumn("row_block", every_block(row_blocks))
        return asked.groupBy(*key).cogroup(dealt).applyInArrow(_searching(find, names), ", ".join(f"{n} long" for n in names))

    found = search(anchors, _positives(n_positives), ["anchor_id", "positive_id", "positive_score"])
    positives = stage(_ranked(found, ["anchor_id"], "positive_id", "positive_score", n_positives).drop("rank"), run_dir, "positives")

    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    found = search(anchors.join(scores, "vec_id"), _negatives(n_negatives, percent),
                   ["anchor_id", "positive_score", "negative_id", "negative_score"])
    negatives = _ranked(found, ["anchor_id", "positive_score"], "negative_id", "negative_score", n_negatives)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
