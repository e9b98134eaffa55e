"""Bikes that arrive at and leave a station, read from its counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import (
    MICROS_PER_MINUTE,
    micros_between,
    plus_minutes,
    time_bucket,
    utc_hour_of_day,
)
from dockpulse.operators.episodes import BUCKET_HOURS, MAX_GAP_MIN
from dockpulse.operators.reports import since


def counter_steps(readings: DataFrame, max_gap_min: int = MAX_GAP_MIN) -> DataFrame:
    """Successive readings of a station at most ``max_gap_min`` minutes apart, with the change in bikes.

    ``station_id, snapshot_ts`` (of the later reading), ``_micros`` between the
    two and ``_change``. Windows cover one day of a station. A reading close to
    midnight also stands in the next day, as the predecessor of its first one.
    """
    day = time_bucket("snapshot_ts", BUCKET_HOURS)
    reach = time_bucket(plus_minutes("snapshot_ts", max_gap_min), BUCKET_HOURS)
    rows = readings.select("station_id", "snapshot_ts", "bikes", day.alias("_day"),
                           F.explode(F.array_distinct(F.array(day, reach))).alias("_bucket"))
    before = Window.partitionBy("station_id", "_bucket").orderBy("snapshot_ts")
    return (rows.withColumns({"_micros": micros_between(F.lag("snapshot_ts").over(before), "snapshot_ts"),
                              "_change": F.col("bikes") - F.lag("bikes").over(before)})
            .where((F.col("_day") == F.col("_bucket")) & (F.col("_micros") <= max_gap_min * MICROS_PER_MINUTE))
            .select("station_id", "snapshot_ts", "_micros", "_change"))


def bike_flows(readings: DataFrame, start) -> DataFrame:
    """Bikes arriving and leaving per station, hour of day (UTC) and hour of observed time.

    ``readings`` are in-scope readings whose number of bikes was published; a
    missing one counts as 0 elsewhere and would look like traffic here. Time in
    holes of the collection is not observed. Nothing is rounded.
    """
    flows = (counter_steps(since(readings, "snapshot_ts", start))
             .groupBy("station_id", utc_hour_of_day("snapshot_ts").alias("hour_of_day"))
             .agg(F.sum("_micros").alias("_micros"),
                  F.sum(F.greatest("_change", F.lit(0))).alias("_in"),
                  F.sum(F.greatest(-F.col("_change"), F.lit(0))).alias("_out")))
    per_hour = lambda bikes: bikes * F.lit(60.0 * MICROS_PER_MINUTE) / F.col("_micros")
    return flows.select("station_id", "hour_of_day", (F.col("_micros") / MICROS_PER_MINUTE).alias("observed_min"),
                        per_hour(F.col("_in")).alias("in_per_hour"), per_hour(F.col("_out")).alias("out_per_hour"),
                        per_hour(F.col("_in") - F.col("_out")).alias("net_per_hour"))
