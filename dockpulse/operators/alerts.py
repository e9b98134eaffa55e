"""Alerts for stations that stay empty or full too long.

An alert belongs to an outage episode and is raised by its first reading a given
time after the start. Readings of an episode follow each other within the gap
threshold, so that reading lies in one of two known windows of that length: the
readings are met by station and window, never by a comparison of time ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.timecols import MICROS_PER_MINUTE, plus_minutes
from dockpulse.operators.episodes import MAX_GAP_MIN

MIN_MINUTES = 30


def _window(ts: str, later: int = 0) -> Column:
    """Start of the fixed window that holds ``ts``, or of one that many windows later."""
    width = F.lit(MAX_GAP_MIN * MICROS_PER_MINUTE)
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / width) + later) * width)


def alert_windows(episodes: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Two windows (``window_ts``) for each episode that may last long enough, and when its alert is due."""
    due = episodes.select("station_id", "start_ts", "end_ts", plus_minutes("start_ts", min_minutes).alias("due_ts"))
    return due.where("end_ts > due_ts").withColumn(
        "window_ts", F.explode(F.array(_window("due_ts"), _window("due_ts", later=1))))


def first_due_readings(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Per episode its first operating reading that is due: time, counters and type of the alert.

    An episode ends before the next healthy reading, so every reading up to its
    end is one of its own. Episodes without a due reading get no row.
    """
    rows = readings.select("station_id", _window("snapshot_ts").alias("window_ts"), "snapshot_ts", "bikes", "docks",
                           F.when(F.col("is_empty"), "empty").otherwise("full").alias("alert_type"))
    due = windows.join(rows, ["station_id", "window_ts"]).where("snapshot_ts >= due_ts and snapshot_ts < end_ts")
    first = F.min_by(F.struct(F.col("snapshot_ts").alias("alert_ts"), "alert_type", "bikes", "docks"), "snapshot_ts")
    return due.groupBy("station_id", "start_ts", "end_ts").agg(first.alias("_a")).select(
        "station_id", "start_ts", "end_ts", "_a.*")


def with_ongoing(alerts: DataFrame, latest: DataFrame) -> DataFrame:
    """The alerts, each marked as ongoing if its episode holds the station's latest in-scope reading."""
    return alerts.join(latest, "station_id").select(
        "station_id", "start_ts", "alert_ts", "alert_type", "bikes", "docks",
        ((F.col("latest_ts") >= F.col("start_ts")) & (F.col("latest_ts") < F.col("end_ts"))).alias("ongoing"))


def outage_alerts(episodes: DataFrame, readings: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """All alerts of the episode fact, from the in-scope readings it was built on."""
    latest = readings.groupBy("station_id").agg(F.max("snapshot_ts").alias("latest_ts"))
    return with_ongoing(first_due_readings(alert_windows(episodes, min_minutes), readings), latest)
