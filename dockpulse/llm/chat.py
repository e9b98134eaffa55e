"""Logged conversations as training text, each dialogue once.

A chat service often logs the whole dialogue again after every turn. Such a
snapshot is the beginning of a longer one, so only conversations that no other
continues are rendered. Each turn gets the hash of all turns up to it; hashes are
combined by exclusive-or, which lets a very long conversation be cut into blocks
that different tasks work on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The markers around a turn of the widespread ChatML layout.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 256


def _turns(conversations: DataFrame) -> DataFrame:
    """Clean turns with two hashes each; repeated rows count once."""
    clean = conversations.select(
        "conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return clean.distinct().select(
        "*", F.floor(F.col("turn") / TURNS_PER_PART).alias("part"),
        F.xxhash64("turn", "role", "text").alias("h1"),
        F.xxhash64("text", "turn", "role", F.lit(1)).alias("h2"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_copies`` of the conversations that no longer one begins with.

    Of equal conversations the one with the smallest ``conv_id`` stays, and
    ``n_copies`` counts them all. Turns are compared by number, role and text.
    """
    turns = _turns(conversations)
    parts = turns.groupBy("conv_id", "part").agg(
        F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"), F.max("turn").alias("last"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("conv_id", "part", F.coalesce(F.bit_xor("p1").over(before), F.lit(0)).alias("c1"),
                           F.coalesce(F.bit_xor("p2").over(before), F.lit(0)).alias("c2"))
    whole = parts.groupBy("conv_id").agg(
        F.bit_xor("p1").alias("k1"), F.bit_xor("p2").alias("k2"), F.max("last").alias("last"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    rolling = (turns.select("conv_id", "part", "turn", F.bit_xor("h1").over(so_far).alias("r1"),
                            F.bit_xor("h2").over(so_far).alias("r2"))
               .join(carried, ["conv_id", "part"])
               .join(whole.select("conv_id", "last"), "conv_id").where("turn < last"))
    beginnings = rolling.select(F.col("r1").bitwiseXOR(F.col("c1")).alias("k1"),
                                F.col("r2").bitwiseXOR(F.col("c2")).alias("k2")).distinct()
    return (whole.groupBy("k1", "k2").agg(F.min("conv_id").alias("conv_id"),
                                          F.count(F.lit(1)).alias("n_copies"))
            .join(beginnings, ["k1", "k2"], "left_anti").select("conv_id", "n_copies"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as text, in parts of at most 256 turn numbers.

    Returns ``conv_id``, ``n_copies``, ``part`` (from 0, in order), ``n_turns`` and
    ``text``; the parts of a conversation joined give its whole text. A missing
    turn number comes first (in part -1), a missing role reads ``unknown``, a
    missing text is empty, rows without ``conv_id`` are left out, and markers
    inside a text are broken up so that they cannot end the turn.
    """
    known = conversations.where("conv_id is not null")
    inner = F.replace(F.replace("text", F.lit(TURN_START), F.lit("< |im_start|>")),
                      F.lit(TURN_END), F.lit("< |im_end|>"))
    turn = F.concat(F.lit(TURN_START), "role", F.lit("\n"), inner, F.lit(TURN_END + "\n"))
    lines = _turns(known).join(maximal_conversations(known), "conv_id")
    return (lines.groupBy("conv_id", "part").agg(
                F.max("n_copies").alias("n_copies"), F.count(F.lit(1)).alias("n_turns"),
                F.sort_array(F.collect_list(F.struct("turn", turn.alias("line")))).alias("lines"))
            .select("conv_id", "n_copies", "part", "n_turns",
                    F.array_join(F.col("lines.line"), "").alias("text")))
