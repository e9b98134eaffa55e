"""How the wording of sources differs within a language, over all terms in use.

Each source of a language has a smoothed share ``p`` for every term that enough documents of the
language hold. Two sources diverge by the sum of ``|p - q|`` over all these terms. Most counts
are small and repeat, so the sum is not taken term by term: the vocabulary is reordered so that
equal counts lie together, each source becomes a column of runs, and a pair of sources costs one
step for each stretch in which neither changes.

The vocabulary is cut into blocks of a bounded size. Each block is ordered, encoded and compared
on its own, and Spark adds up the blocks' parts of each pair, so no task ever holds a whole
vocabulary. All arithmetic is on integers.

Null language, source and text count as the empty text. Each row counts as one document. A source
without any kept term still has a row with each other source of its language.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.columns import stage, whole_text

#: ASCII letters and everything beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^a-z\x80-\xff]")
#: Bytes of a text that are split at once, and counts that a task holds before it passes them on.
PIECE_BYTES, HELD_COUNTS = 1 << 20, 500_000
#: Terms times sources of one block, and the fewest terms it gets.
BLOCK_CELLS, BLOCK_TERMS = 1 << 14, 256


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in pieces that end between two terms."""
    at = 0
    while at < len(text):
        cut = NO_TERM.search(text, at + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        yield TERM.findall(text, at, end)
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents by language, source and term; each group also gives a row without a term."""
    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), times in places.items():
            known = [None, *times]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(known), pa.string()), pa.array([source] * len(known), pa.string()),
                 pa.array(known, pa.binary()).cast(pa.string()), pa.array([0, *times.values()], pa.int64()),
                 pa.array([0, *map(holders[lang, source].__getitem__, times)], pa.int64())],
                ["lang", "source", "term", "n", "n_docs"])

    places, holders, held = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            times, own = places[lang, source], set()
            held -= len(times)
            for terms in _terms(text.as_py().lower()):
                times.update(terms)
                own.update(terms)
            holders[lang, source].update(own)
            held += len(times) + 1
            if held >= HELD_COUNTS:
                yield from rows()
                places, holders, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from rows()


def _runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its value."""
    starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
    return starts, column[starts]


def _run_difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> int:
    """The sum of ``|a - b|`` over ``n`` rows, one step for each stretch between two run boundaries."""
    starts = np.union1d(a[0], b[0])
    value_a, value_b = (values[np.searchsorted(at, starts, "right") - 1] for at, values in (a, b))
    return int(np.abs(value_a - value_b) @ np.diff(starts, append=n))


def _compare_block(block: pa.Table) -> pa.Table:
    """For each two sources, their difference over the terms of one block of one language."""
    source = block["source"].combine_chunks().dictionary_encode()
    term = block["term"].combine_chunks().dictionary_encode()
    names, n_terms = source.dictionary, len(term.dictionary)
    column, p = source.indices.to_numpy(), block["p"].to_numpy()
    row = term.indices.fill_null(-1).to_numpy()
    # Rows without a term hold what a source's absent terms count for.
    shares = np.zeros((n_terms, len(names)), np.int64)
    shares[:, column[row < 0]] = p[row < 0]
    shares[row[row >= 0], column[row >= 0]] = p[row >= 0]
    if n_terms:
        variety = [len(np.unique(shares[:, i])) for i in range(len(names))]
        by_variety = np.argsort(variety, kind="stable")  # few different counts first: the longest runs
        shares = shares[np.lexsort(shares[:, by_variety[::-1]].T)]
        runs = [_runs(shares[:, i]) for i in range(len(names))]
    first, second = np.triu_indices(len(names), 1)
    values = [_run_difference(runs[i], runs[j], n_terms) if n_terms else 0 for i, j in zip(first, second)]
    lang = pa.array([block["lang"][0].as_py()] * len(first), pa.string())
    return pa.Table.from_arrays([lang, names.take(pa.array(first)), names.take(pa.array(second)), pa.array(values, pa.int64())],
                                ["lang", "a", "b", "value"])


def _share(n: str, total: str, n_terms: str):
    """``1 + floor(10^9 (n + 5) / (total + 5 n_terms))`` without rounding; NULL where no term is kept."""
    return F.expr(f"CASE WHEN {n_terms} > 0 THEN CAST(1 + (CAST({n} + 5 AS DECIMAL(20,0)) * 1000000000BD) "
                  f"DIV CAST({total} + 5 * {n_terms} AS DECIMAL(20,0)) AS BIGINT) END")


def source_divergence(docs: DataFrame, run_dir: str, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Rows ``lang, source, part, item, value, rank``, ranked by value within each source and part.

    Part ``pair`` has each other source of the language with their difference. Part ``term`` has
    up to ``top_terms`` terms that the source uses more than its language does. ``min_docs`` is
    the number of documents of a language that must hold a term.
    """
    columns = [whole_text(F.col(c)).alias(c) for c in ("lang", "source", "text")]
    found = docs.select(*columns).mapInArrow(_count, "lang string, source string, term string, n long, n_docs long")
    counts = stage(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")),
                   run_dir, "counts")

    vocabulary = (counts.where("term IS NOT NULL").groupBy("lang", "term")
                  .agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("_docs")).where(F.col("_docs") >= min_docs).drop("_docs"))
    kept = stage(counts.drop("n_docs").join(vocabulary, ["lang", "term"]), run_dir, "kept")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
                 .groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total")))
    groups = counts.where("term IS NULL").select("lang", "source")
    blocks = F.ceil(F.col("n_terms") / F.greatest(F.lit(BLOCK_TERMS), F.floor(F.lit(BLOCK_CELLS) / F.col("n_sources"))))
    sizes = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources")).join(languages, "lang", "left")
    sizes = sizes.na.fill(0).withColumn("n_blocks", F.greatest(F.lit(1), blocks).cast("int"))
    groups = stage(groups.join(sizes, "lang").join(totals, ["lang", "source"], "left").na.fill(0, ["total"]), run_dir, "groups")

    cells = kept.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "n_terms"))
    block = F.pmod(F.xxhash64("term"), F.col("n_blocks")).cast("int")
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), "source",
                           F.lit(None).cast("string").alias("term"), _share("0", "total", "n_terms").alias("p"))
    columns_of_runs = cells.select("lang", block.alias("block"), "source", "term", "p").unionByName(absent.na.fill(0, ["p"]))
    pairs = (columns_of_runs.groupBy("lang", "block").applyInArrow(_compare_block, "lang string, a string, b string, value long")
             .groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("_"), "value").select("lang", "_.source", F.lit("pair").alias("part"), "_.item", "value")

    above = F.col("p") - _share("lang_n", "lang_total", "n_terms")
    terms = cells.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    return pairs.withColumn("rank", order).unionByName(terms.withColumn("rank", order).where(F.col("rank") <= top_terms))
