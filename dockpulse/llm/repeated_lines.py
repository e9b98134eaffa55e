"""Lines that many documents share: menus, footers, notices.

Only hashes of the lines travel: counting the documents of each line and finding
the places to drop needs no text. The text moves once, when the places of a
document meet it again and the stretches between them are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.columns import ASCII_SPACE, ascii_lower, whole_text


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``pos`` and the hashed key (``h1``, ``h2``) of each line long enough to count."""
    lines = docs.select("doc_id", F.posexplode(F.split(whole_text(F.col("text")), "\n")))
    keyed = lines.select("doc_id", "pos", ascii_lower(F.btrim("col", F.lit(ASCII_SPACE))).alias("key"))
    return keyed.where(F.char_length("key") >= min_chars).select(
        "doc_id", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, except in the one with the largest id.

    A line is compared without ASCII white space at its ends and without the case
    of A to Z; shorter ones than ``min_chars`` always stay. Returns ``doc_id``,
    ``text`` (the lines left, in order), ``n_lines`` before dropping and
    ``n_dropped``. A null or empty text is one empty line. Documents without an id
    keep all lines and do not count. Repeated rows give the same result twice.
    """
    lines = _keyed_lines(docs, min_chars)
    common = (lines.groupBy("h1", "h2")
              .agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_id"))
              .where(F.col("n_docs") >= min_docs))
    dropped = (lines.join(common, ["h1", "h2"]).where("doc_id <> last_id")
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("cuts")))
    split = docs.select("doc_id", F.split(whole_text(F.col("text")), "\n").alias("lines"))
    marked = split.join(dropped, "doc_id", "left").withColumn(
        "cuts", F.coalesce("cuts", F.array().cast("array<int>")))
    edges = marked.withColumn("edges", F.concat(F.array(F.lit(-1)), "cuts", F.array(F.size("lines"))))
    stretches = F.transform(
        F.sequence(F.lit(0), F.size("cuts")),
        lambda i: F.slice("lines", F.get("edges", i) + 2, F.get("edges", i + 1) - F.get("edges", i) - 1))
    return edges.select(
        "doc_id",
        F.when(F.size("cuts") == 0, F.array_join("lines", "\n"))
        .otherwise(F.array_join(F.flatten(stretches), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.size("cuts").cast("long").alias("n_dropped"))
