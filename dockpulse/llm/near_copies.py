"""Texts that share nearly all of their word shingles.

A document is the set of its hashed shingles. Equal sets are one class from the
start. Two sets can only be similar enough if they share one of their rarest
shingles, so classes are dealt into tiles by such a shingle and by size. In a
tile, bitmaps of 512 bits bound the overlap from above, and only pairs that the
bound lets through have their sorted arrays intersected.

Large families of copies would fill a tile with pairs. They are tied together
first: each class is compared with the leaders of a few samples of its shingles,
and pairs whose classes are connected already are never formed. So every link
between different components is still looked for, but a family of ``n`` texts
costs about ``n`` comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import grams
from dockpulse.llm.columns import stage
from dockpulse.llm.components import components

#: Counters for how common a shingle is; they only decide which shingles count as rare.
COUNTERS = 1 << 20
_COUNTER_BLOCK = 1 << 14
BITMAP_WORDS = 8
#: Samples by which families are tied together.
SAMPLES = 6
_SALTS = grams.mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text.

    A text with fewer words is one shingle as a whole, one without words has none.
    """
    for first, data, bounds in grams.pieces(texts):
        low = grams.LOWER[data]
        starts, ends, rows = grams.words(low, bounds)
        hashes = grams.stretch(grams.prefix_hashes(low), starts, ends)
        found, owner = grams.word_grams(hashes, rows, n_words)
        cuts = np.searchsorted(owner, np.arange(len(bounds)))
        word_cuts = np.searchsorted(rows, np.arange(len(bounds)))
        for row in range(len(bounds) - 1):
            own = found[cuts[row]:cuts[row + 1]]
            short = hashes[word_cuts[row]:word_cuts[row + 1]]
            if not len(own) and len(short):
                own, _ = grams.word_grams(short, np.zeros(len(short), int), len(short))
            yield first + row, grams.distinct(own)


def _how_common(docs: DataFrame, n_words: int) -> np.ndarray:
    """In how many documents the shingles of each counter occur, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, own in shingle_sets(batch["text"], n_words):
                np.add.at(sums, (own % np.uint64(COUNTERS)).astype(np.int64), 1)
        blocks = sums.astype(np.uint32).reshape(-1, _COUNTER_BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()),
                                          pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])

    def add(pdf):
        total = np.sum([np.frombuffer(c, np.uint32) for c in pdf["counts"]], axis=0, dtype=np.uint64)
        return pdf.iloc[:1].assign(counts=[np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()])

    # The table has the same size for every corpus.
    rows = (docs.select("text").mapInArrow(count, "block int, counts binary")
            .groupBy("block").applyInPandas(add, "block int, counts binary").collect())
    table = np.zeros(COUNTERS, dtype=np.uint32)
    for row in rows:
        table[row["block"] * _COUNTER_BLOCK:(row["block"] + 1) * _COUNTER_BLOCK] = np.frombuffer(row["counts"], np.uint32)
    return table


def _sketches(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Per document: size, key of the set, bitmap, rare shingles and samples.

    Sets that share ``percent`` of their union share one of the rare shingles.
    """
    common = docs.sparkSession.sparkContext.broadcast(_how_common(docs, n_words))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, own in shingle_sets(batch["text"], n_words):
                n = len(own)
                needed = -(-percent * n // 100)
                often = common.value[(own % np.uint64(COUNTERS)).astype(np.int64)]
                rare = own[np.lexsort((own, often))[:n - needed + 1]] if n else own
                # A bit is set when an odd number of shingles fall on it: sets that differ
                # in d shingles differ in at most d bits, however large they are.
                odd = np.bincount((own >> np.uint64(40)).astype(np.int64) % (64 * BITMAP_WORDS),
                                  minlength=64 * BITMAP_WORDS) % 2 if n else np.zeros(64 * BITMAP_WORDS, int)
                bits = np.packbits(odd.astype(np.uint8)).view(np.int64)
                samples = [int(grams.mixed(own ^ salt).min().view(np.int64)) for salt in _SALTS] if n else []
                out.append((n, int(np.bitwise_xor.reduce(grams.mixed(own), initial=np.uint64(n)).view(np.int64)),
                            int(own.sum(dtype=np.uint64).view(np.int64)), bits, rare.view(np.int64), samples,
                            float(np.mean(np.minimum(often, 1000))) if n else 0.0))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"]] + [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)],
                ["doc_id", "n", "k1", "k2", "bits", "rare", "samples", "shared"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n long, k1 long, k2 long, bits array<long>, rare array<long>, "
                "samples array<long>, shared double")


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and bitmaps of ``x`` and ``y`` leave room for a large enough overlap."""
    differing = sum((F.bit_count(F.expr(f"x.bits[{i}] ^ y.bits[{i}]")) for i in range(BITMAP_WORDS)), F.lit(0))
    total = F.col("x.n") + F.col("y.n")
    # overlap <= (total - differing) / 2 and union = total - overlap
    return (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & (
        100 * (total - differing) >= percent * (total + differing))


#: Bytes of each shingle hash that travel to the comparison.
_SENT = 5
#: Bits of the table that tells which texts are in no pair. It has one size for every corpus;
#: where it fills up, more texts travel than need to, and the result stays the same.
_ID_BITS = 1 << 26


def _in_pairs(pairs: DataFrame, side: str):
    """A test whether ids may stand on one side of ``pairs``, for dropping the other texts where they lie."""
    bit = F.pmod(side, F.lit(_ID_BITS))
    words = pairs.select(F.floor(bit / 64).cast("int").alias("word"), F.pmod(bit, F.lit(64)).cast("int").alias("bit"))
    rows = words.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    table = np.zeros(_ID_BITS // 64, np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = pairs.sparkSession.sparkContext.broadcast(table)

    def test(ids: pa.Array) -> pa.Array:
        at = ids.to_numpy() & (_ID_BITS - 1)
        return pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return test


def _verified(pairs: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, by intersecting sorted arrays.

    Only the sets of ``b`` travel, to the texts of ``a``; many pairs may have the same ``b``.
    Texts in no pair stay where they are.
    """
    is_a, is_b = _in_pairs(pairs, "a"), _in_pairs(pairs, "b")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(is_a(batch["a"]))

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(is_b(batch["b"]))
            sent = [own.byteswap().view(np.uint8).reshape(-1, 8)[:, :_SENT].tobytes()
                    for _, own in shingle_sets(batch["text"], n_words)]
            yield pa.RecordBatch.from_arrays([batch["b"], pa.array(sent, pa.binary())], ["b", "shingles"])

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for (row, own), sent in zip(shingle_sets(batch["text"], n_words), batch["shingles"], strict=True):
                other = np.zeros((len(sent.as_buffer()) // _SENT, 8), np.uint8)
                other[:, :_SENT] = np.frombuffer(sent.as_buffer(), np.uint8).reshape(-1, _SENT)
                other = other.view(np.uint64).ravel().byteswap() >> np.uint64(64 - 8 * _SENT)
                both = len(np.intersect1d(own >> np.uint64(64 - 8 * _SENT), other, assume_unique=True))
                linked.append(100 * both >= percent * (len(own) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    # The hints keep the plan the same at every size: texts are moved, never sent to all.
    sets = docs.select(F.col("doc_id").alias("b"), "text").mapInArrow(arrays, "b long, shingles binary")
    sent = pairs.hint("merge").join(sets.hint("merge"), "b")
    both = docs.select(F.col("doc_id").alias("a"), "text").mapInArrow(texts, "a long, text string").join(sent.hint("merge"), "a")
    return both.select("a", "b", "text", "shingles").mapInArrow(intersect, "a long, b long")


def near_copies(docs: DataFrame, run_dir: str, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents are linked when their distinct shingles of ``n_words`` words have
    ``percent`` of their union in common. Words end at ASCII white space and A to Z
    count as a to z. A text with fewer words is one shingle; null texts and texts
    without words have none and are linked with nothing. Rows without an id are
    left out. Repeated rows are one document.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    rows = stage(_sketches(docs, n_words, percent), run_dir, "sketches")
    same = rows.where("n > 0").groupBy("n", "k1", "k2").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = stage(rows.drop("rare").join(same.select("id", "copies"), F.col("doc_id") == F.col("id"))
                    .drop("doc_id").dropDuplicates(["id"]), run_dir, "classes")

    # Tie families together through the leaders of samples.
    sampled = classes.select("id", "n", F.struct("copies", "shared", F.negative("id").alias("id")).alias("rank"),
                             F.posexplode("samples").alias("which", "sample"))
    leaders = sampled.groupBy("which", "sample").agg(F.max("rank").alias("top"), F.count(F.lit(1)).alias("size"))
    met = (sampled.join(leaders.where("size > 1"), ["which", "sample"])
           .select("id", F.negative("top.id").alias("leader")).where("id <> leader").distinct())
    small = classes.select("id", "n", "bits")
    pairs = stage(met.join(small.alias("x"), "id").join(small.withColumnRenamed("id", "leader").alias("y"), "leader")
                  .where(_may_be_similar(percent)).select(F.col("id").alias("a"), F.col("leader").alias("b")),
                  run_dir, "family-pairs")
    links = stage(_verified(pairs, docs, n_words, percent), run_dir, "family-links")
    tied = stage(components(links, run_dir, "families"), run_dir, "families")

    # Look for links between what is still apart, in tiles of a rare shingle and a size band.
    rare = rows.select(F.col("doc_id").alias("id"), "rare")
    labelled = stage(classes.join(tied.withColumnRenamed("node", "id"), "id", "left").join(rare, "id").select(
        "id", "n", "bits", "rare", F.coalesce("component", "id").alias("component"),
        # A little wider than the ratio of sizes, so that rounding never puts two bands between a pair.
        F.floor(F.log("n") / F.lit(-1.01 * np.log(percent / 100))).alias("band")), run_dir, "labelled")
    # The smaller set of a pair shares more of itself than the larger one, so fewer of its rarest
    # shingles must be tried. This keeps short texts from one template apart that differ in a word.
    needed = F.ceil(F.lit(2 * percent) * F.col("n") / F.lit(100 + percent) - 1e-9)
    posts = labelled.select("id", "component", "n", F.posexplode("rare").alias("place", "shingle")).withColumn(
        "first", F.col("place") <= F.col("n") - needed)
    mixed = posts.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                         F.bool_or("first").alias("tried")).where("lo < hi and tried")
    open_ = stage(posts.join(mixed.select("shingle"), "shingle").groupBy("id").agg(
        F.collect_set(F.struct("shingle", "first")).alias("shingles")).join(labelled.drop("rare"), "id"), run_dir, "open")
    tiles = open_.select("id", "n", "bits", "component", "band", F.explode("shingles").alias("_")).select("*", "_.*").drop("_")
    smaller = tiles.where("first").withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    apart = (tiles.alias("x").join(smaller.alias("y"), ["shingle", "band"])
             .where((F.col("x.component") != F.col("y.component")) & (F.col("x.n") >= F.col("y.n")) & _may_be_similar(percent))
             .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    more = _verified(stage(apart, run_dir, "other-pairs"), docs, n_words, percent)
    joined = components(links.unionAll(more), run_dir, "all")

    by_set = same.select("n", "k1", "k2", "id").join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "n", "k1", "k2", F.coalesce("component", "id").alias("component"))
    return rows.join(by_set, ["n", "k1", "k2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
