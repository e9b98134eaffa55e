"""Outage episodes: gaps and islands over each station's in-scope readings.

An episode is an unbroken run of outage readings of one station. It starts at
an outage reading whose previous in-scope reading is absent, not in outage, or
more than ``max_gap_min`` minutes older (exactly 15:00 continues). Each reading
ends at the next one if that is at most ``max_gap_min`` minutes away, else
``nominal_min`` minutes after its own time; a healthy next reading still ends
it. Episode numbers are a running count of starts per station over all history.

Scale: a window over a whole station would put that station's entire history
in one task, and one station may hold a large share of all rows. The windows
here are therefore evaluated in two levels:

1. rows are split into (station, time bucket) partitions, and ``lag``,
   ``lead`` and the running count are computed inside each bucket;
2. a small per-bucket summary (first and last reading, starts inside the
   bucket) is windowed per station, ordered by bucket, which yields the
   neighbours across bucket edges and the number of starts before each bucket;
3. the summary is joined back on (station, bucket). The big side is already
   partitioned on that key by step 1, so only the summary is shuffled.

The result equals the single window over the whole station, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.rounding import micros_to_minutes
from dockpulse.functions.timecols import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    plus_minutes,
    time_bucket,
)

MAX_GAP_MIN = 15
NOMINAL_MIN = 5
BUCKET_HOURS = 24


def bucketed_states(readings: DataFrame, bucket_hours: int = BUCKET_HOURS,
                    with_full: bool = False) -> DataFrame:
    """``station_id, snapshot_ts, _state, _bucket`` of in-scope readings.

    The reading's class travels as one small int (0 healthy, 1 empty, 2 full),
    so the local windows and the bucket summary read exactly the same columns
    and Spark can reuse one shuffle for both.
    """
    state = F.when(F.col("is_outage"), 1).otherwise(0)
    if with_full:
        state = F.when(F.col("is_full"), 2).otherwise(state)
    base = readings.select("station_id", "snapshot_ts", state.alias("_state")).withColumn(
        "_bucket", time_bucket("snapshot_ts", bucket_hours))
    # Stated up front, so the join below infers no extra filter on one branch only.
    return base.where(F.col("station_id").isNotNull() & F.col("_bucket").isNotNull())


def local_windows(base: DataFrame, max_gap_min: int = MAX_GAP_MIN) -> DataFrame:
    """Neighbours, start markers and running start counts inside each (station, bucket)."""
    gap = F.lit(max_gap_min * MICROS_PER_MINUTE)
    local_w = Window.partitionBy("station_id", "_bucket").orderBy("snapshot_ts")
    local = base.withColumns({
        "_lp_ts": F.lag("snapshot_ts").over(local_w),
        "_lp_state": F.lag("_state").over(local_w),
        "_ln_ts": F.lead("snapshot_ts").over(local_w),
    })
    # A start decided inside the bucket (the bucket's first row is settled later).
    local = local.withColumn(
        "_inner_start",
        F.when(F.col("_lp_ts").isNotNull() & (F.col("_state") > 0)
               & ((F.col("_lp_state") == 0) | (micros_between("_lp_ts", "snapshot_ts") > gap)), 1)
        .otherwise(0))
    return local.withColumn(
        "_inner_run",
        F.sum("_inner_start").over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def bucket_summary(local: DataFrame) -> DataFrame:
    """Per (station, bucket): first and last reading, their class, and the starts inside."""
    return local.groupBy("station_id", "_bucket").agg(
        F.min("snapshot_ts").alias("_first_ts"),
        F.min_by("_state", "snapshot_ts").alias("_first_state"),
        F.max("snapshot_ts").alias("_last_ts"),
        F.max_by("_state", "snapshot_ts").alias("_last_state"),
        F.sum("_inner_start").cast("long").alias("_inner_starts"),
    )


def bucket_edges(summary: DataFrame, max_gap_min: int = MAX_GAP_MIN) -> DataFrame:
    """Per (station, bucket): the neighbours across its edges and the starts before it.

    Windowed per station over buckets, a table of stations x buckets, small
    next to the readings.
    """
    gap = F.lit(max_gap_min * MICROS_PER_MINUTE)
    station_w = Window.partitionBy("station_id").orderBy("_bucket")
    edges = summary.withColumns({
        "_prev_last_ts": F.lag("_last_ts").over(station_w),
        "_prev_last_state": F.lag("_last_state").over(station_w),
        "_next_first_ts": F.lead("_first_ts").over(station_w),
    })
    edges = edges.withColumn(
        "_first_start",
        F.when((F.col("_first_state") > 0)
               & (F.col("_prev_last_ts").isNull() | (F.col("_prev_last_state") == 0)
                  | (micros_between("_prev_last_ts", "_first_ts") > gap)), 1).otherwise(0))
    edges = edges.withColumn(
        "_starts_before",
        F.coalesce(F.sum(F.col("_first_start") + F.col("_inner_starts")).over(
            station_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return edges.select("station_id", "_bucket", "_prev_last_ts", "_prev_last_state",
                        "_next_first_ts", "_first_start", "_starts_before")


def assemble(local: DataFrame, edges: DataFrame, with_full: bool = False) -> DataFrame:
    """Join the bucket edges back onto the local windows (same partitioning, no reshuffle)."""
    joined = local.join(edges, ["station_id", "_bucket"])
    first_in_bucket = F.col("_lp_ts").isNull()
    prev_state = F.when(first_in_bucket, F.col("_prev_last_state")).otherwise(F.col("_lp_state"))
    extra = [(F.col("_state") == 2).alias("is_full")] if with_full else []
    return joined.select(
        "station_id",
        "snapshot_ts",
        (F.col("_state") > 0).alias("is_outage"),
        F.when(first_in_bucket, F.col("_prev_last_ts")).otherwise(F.col("_lp_ts")).alias("prev_ts"),
        (prev_state > 0).alias("prev_is_outage"),
        F.coalesce(F.col("_ln_ts"), F.col("_next_first_ts")).alias("next_ts"),
        F.when(first_in_bucket, F.col("_first_start")).otherwise(F.col("_inner_start"))
         .cast("int").alias("episode_start"),
        (F.col("_starts_before") + F.col("_first_start") + F.col("_inner_run"))
        .cast("long").alias("episode_no"),
        *extra,
    )


def _neighbours(readings: DataFrame, max_gap_min: int, bucket_hours: int,
                with_full: bool = False) -> DataFrame:
    """Per reading: previous time and outage flag, next time, start marker, episode number."""
    local = local_windows(bucketed_states(readings, bucket_hours, with_full), max_gap_min)
    return assemble(local, bucket_edges(bucket_summary(local), max_gap_min), with_full)


def with_row_end(n: DataFrame, max_gap_min: int = MAX_GAP_MIN,
                 nominal_min: int = NOMINAL_MIN, with_full: bool = False) -> DataFrame:
    """Marker columns in order, with each reading's end."""
    near_next = F.col("next_ts").isNotNull() & (
        micros_between("snapshot_ts", "next_ts") <= F.lit(max_gap_min * MICROS_PER_MINUTE))
    return n.select(
        "station_id", "snapshot_ts", "is_outage", "prev_ts", "prev_is_outage", "next_ts",
        "episode_start",
        F.when(near_next, F.col("next_ts")).otherwise(plus_minutes("snapshot_ts", nominal_min))
         .alias("row_end"),
        "episode_no",
        *(["is_full"] if with_full else []),
    )


def reading_neighbours(readings: DataFrame, bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """Per in-scope reading: the same station's previous and next in-scope readings.

    ``gap_prev_s`` is the gap to the previous reading in whole seconds, rounded down.
    """
    n = _neighbours(readings, MAX_GAP_MIN, bucket_hours)
    return n.select(
        "station_id", "snapshot_ts", "is_outage", "prev_ts", "prev_is_outage", "next_ts",
        F.floor(micros_between("prev_ts", "snapshot_ts") / F.lit(MICROS_PER_SECOND))
         .cast("long").alias("gap_prev_s"),
    )


def episode_markers(readings: DataFrame, max_gap_min: int = MAX_GAP_MIN,
                    nominal_min: int = NOMINAL_MIN, bucket_hours: int = BUCKET_HOURS,
                    with_full: bool = False) -> DataFrame:
    """Per in-scope reading: neighbours, start marker, row end and episode number.

    ``with_full`` also returns the reading's ``is_full`` (``outage_episodes``
    needs it to type the episode).
    """
    n = _neighbours(readings, max_gap_min, bucket_hours, with_full)
    return with_row_end(n, max_gap_min, nominal_min, with_full)


def outage_episodes(markers: DataFrame, **measures: Column) -> DataFrame:
    """The episode fact: one row per station and episode number.

    ``markers`` is :func:`episode_markers` output with ``is_full``. A flip
    between empty and full does not split an episode; a mixed episode is
    ``full``. Durations are minutes rounded exactly, half up, to 1 place. The
    grouping combines map-side, so a long episode never gathers in one task.
    ``measures`` are further aggregates over an episode's markers, by column name.
    """
    return (markers.where(F.col("is_outage"))
                   .groupBy("station_id", "episode_no")
                   .agg(F.bool_or("is_full").alias("_any_full"),
                        F.min("snapshot_ts").alias("start_ts"),
                        F.max("row_end").alias("end_ts"),
                        F.count(F.lit(1)).alias("n_readings"),
                        *(m.alias(name) for name, m in measures.items()))
                   .select("station_id",
                           "episode_no",
                           F.when(F.col("_any_full"), F.lit("full")).otherwise(F.lit("empty"))
                            .alias("outage_type"),
                           "start_ts",
                           "end_ts",
                           F.col("n_readings").cast("long").alias("n_readings"),
                           micros_to_minutes(micros_between("start_ts", "end_ts"), 1)
                           .alias("duration_min"),
                           *measures))


def episodes_from_readings(readings: DataFrame, max_gap_min: int = MAX_GAP_MIN,
                           nominal_min: int = NOMINAL_MIN,
                           bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """The episode fact straight from in-scope readings."""
    return outage_episodes(episode_markers(readings, max_gap_min, nominal_min, bucket_hours,
                                           with_full=True))
