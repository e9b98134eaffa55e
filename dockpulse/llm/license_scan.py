"""Licence phrases and notices in texts, found by diagonals of shared word pairs.

Every pair of neighbouring words of a text is hashed and joined to the positions
where the same pair stands in a template. Pairs that lie at the same offset
between text and template are one diagonal: a full diagonal is the template word
for word. Diagonals a few words apart are merged, so that a notice with a word
added or left out is still found.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.columns import ascii_lower, whole_text

#: Phrases that count wherever their words stand next to each other, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Longer names and notices, found also with small changes, with their labels.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "licensed under the apache license version 2 0": "apache-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "creative commons attribution": "cc-by-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software":
        "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted":
        "bsd-notice",
}

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_HEADER = 0


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A to Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(whole_text(text)), _BREAKS), "")


def _templates(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row for each word pair of each template, and one that every document meets."""
    rows = [(None, None, None, -1, 0, False)]
    for is_phrase, texts in ((True, phrases), (False, notices)):
        for phrase, label in texts.items():
            parts = re.split(_BREAKS, phrase)
            if len(parts) < 2:
                raise ValueError(f"a template needs 2 words or more: {phrase!r}")
            rows += [(a, b, label, i, len(parts) - 1, is_phrase)
                     for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
    table = spark.createDataFrame(
        rows, "a string, b string, label string, at int, n_pairs int, is_phrase boolean")
    return table.withColumn("pair", F.when(F.col("at") < 0, F.lit(_HEADER).cast("long"))
                            .otherwise(F.xxhash64("a", "b")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, slack: int = 2,
                  min_cover: float = 0.85) -> DataFrame:
    """Licences in each document.

    Returns ``doc_id``, ``n_words``, ``spans`` (label, first word, share of the
    template found, whether it is a phrase found word for word). A notice counts when diagonals at most ``slack`` words
    apart cover ``min_cover`` of its word pairs. Null and empty texts have no
    words and no spans. Repeated rows of one id are one document.
    """
    # Which pairs of a template were found is kept as bits, in as many numbers as its length takes.
    text = docs.select("doc_id", words(F.col("text")).alias("w"))
    # Pair i is words i-1 and i; pair 0 is there for every document, even an empty one.
    pairs = text.select("doc_id", F.size("w").alias("n_words"), F.posexplode(
        F.arrays_zip(F.concat(F.array(F.lit(None).cast("string")), "w").alias("left"),
                     F.col("w").alias("right"))))
    keyed = pairs.select("doc_id", "n_words", "pos", F.col("col.left").alias("l"),
                         F.col("col.right").alias("r"),
                         F.when(F.col("pos") == 0, F.lit(_HEADER).cast("long"))
                         .otherwise(F.xxhash64("col.left", "col.right")).alias("pair"))
    # The templates are the caller's short lists, so their table is small at any corpus size.
    hits = keyed.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "pair").where(
        "(pos = 0 and at < 0) or (l = a and r = b)")
    diagonals = (hits.groupBy("doc_id", "label", "is_phrase", "n_pairs",
                              (F.col("pos") - 1 - F.col("at")).alias("start"), F.expr("greatest(at, 0) div 64").alias("part"))
                 .agg(F.max("n_words").alias("n_words"), F.expr("bit_or(shiftleft(1L, greatest(at, 0) % 64))").alias("found")))
    along = Window.partitionBy("doc_id", "label", "is_phrase").orderBy("start")
    # A phrase must stand word for word, so its diagonals stay apart.
    is_new = F.col("start") - F.lag("start").over(along) > F.when(F.col("is_phrase"), 0).otherwise(slack)
    regions = diagonals.withColumn("is_new", F.coalesce(is_new, F.lit(True)).cast("int")).withColumn(
        "region", F.sum("is_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    region = ["doc_id", "label", "is_phrase", "n_pairs", "region"]
    spans = (regions.groupBy(*region, "part")
             .agg(F.min("start").alias("start"), F.max("n_words").alias("n_words"),
                  F.bit_count(F.bit_or("found")).alias("n_found"))
             .groupBy(*region).agg(F.min("start").alias("start"), F.max("n_words").alias("n_words"), F.sum("n_found").alias("n_found")))
    cover = F.col("n_found") / F.when(F.col("n_pairs") > 0, F.col("n_pairs"))
    is_whole = F.when(F.col("is_phrase"), F.col("n_found") == F.col("n_pairs")).otherwise(cover >= min_cover)
    span = F.struct("start", "label", cover.alias("cover"), "is_phrase")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(is_whole, span))).alias("spans"))


def license_summary(found: DataFrame) -> DataFrame:
    """Per document: places and labels of the phrases, all labels, and a score.

    The score is the largest share of a template found (0 without any).
    """
    exact = F.filter("spans", lambda s: s["is_phrase"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(
        F.transform(spans, lambda s: s["label"]))), ",")
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda s: s["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("exact", lambda s: s["start"])).cast("long").alias("last_word"),
        joined(F.col("exact")).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"))
