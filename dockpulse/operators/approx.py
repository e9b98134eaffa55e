"""Approximate versions of the exact counts, for histories too large to sort.

* medians come from ``percentile_approx``, whose answer is always one of the
  input values and whose rank error is at most ``n / accuracy``;
* distinct counts come from HyperLogLog sketches (``hll_sketch_agg``). The
  sketches merge map-side, so a group never gathers its rows in one task, and
  small groups are counted exactly (the sketch keeps a plain coupon list until
  it fills).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.rounding import half_up_ratio, percent
from dockpulse.functions.timecols import utc_hour
from dockpulse.operators.reports import since

MEDIAN_ACCURACY = 10_000
GLOBAL_LG_K = 16
GROUP_LG_K = 12


def approx_episode_duration_median(episodes: DataFrame, start,
                                   accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per outage type since ``start``: count, approximate median and maximum minutes."""
    return (since(episodes, "start_ts", start)
            .groupBy("outage_type")
            .agg(F.count(F.lit(1)).cast("long").alias("n_episodes"),
                 F.percentile_approx("duration_min", 0.5, accuracy).cast("double")
                  .alias("approx_median_min"),
                 F.max("duration_min").cast("double").alias("max_min")))


def _state_key(station_id: str = "station_id", last_reported: str = "last_reported"):
    # A NULL last_reported is one value per station: hash the pair with a marker for NULL.
    return F.xxhash64(F.col(station_id),
                      F.coalesce(F.unix_micros(F.col(last_reported)), F.lit(-(2 ** 62))))


def approx_published_states(states: DataFrame, start, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """Oversampling since ``start`` with an approximate count of published states."""
    agg = (since(states, "snapshot_ts", start).where(F.col("is_operating"))
           .agg(F.count(F.lit(1)).alias("n_readings"),
                F.hll_sketch_estimate(F.hll_sketch_agg(_state_key(), lg_k)).alias("approx_states")))
    return agg.select(
        F.col("n_readings").cast("long").alias("n_readings"),
        F.when(F.col("n_readings") > 0, F.col("approx_states")).otherwise(0).cast("long").alias("approx_states"),
        half_up_ratio("n_readings", "approx_states", 2).alias("factor"))


def approx_station_hour_states(readings: DataFrame, lg_k: int = GROUP_LG_K) -> DataFrame:
    """Hourly fact with an approximate count of distinct published states per station-hour."""
    grouped = (readings.withColumn("hour_ts", utc_hour("snapshot_ts"))
               .groupBy("station_id", "hour_ts")
               .agg(F.count(F.lit(1)).alias("n_readings"),
                    F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_micros("last_reported"), lg_k))
                     .alias("_states"),
                    F.count_if(F.col("is_outage")).alias("_o")))
    return grouped.select(
        "station_id", "hour_ts",
        F.col("n_readings").cast("long").alias("n_readings"),
        F.least(F.coalesce(F.col("_states"), F.lit(0)), F.col("n_readings")).cast("long")
         .alias("approx_published_states"),
        percent("_o", "n_readings", 2).alias("outage_pct"))
