"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.columns import stage


def components(links: DataFrame, run_dir: str, name: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches by ``links`` (``a``, ``b``).

    Each round first ties every neighbour above a node to the least one around it
    and then every node to its least neighbour, until each component is a star.
    A node with very many links is only ever a minimum and one side of a join.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), run_dir, f"{name}-0")
    state, turn = None, 0
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state, turn = now, turn + 1
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        edges = stage(small.select("col.a", "col.b").where("a <> b").distinct(), run_dir, f"{name}-{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct())
