"""Diagnostics of the landed data: orphans, namesakes, key conflicts, feed lag.

These explain why the facts hold what they hold: readings of unknown stations
drop out of both facts, namesakes merge in the ranking, a key landed twice
with other values is settled by first-write-wins, and a frozen feed clock
shows up as one snapshot carried by many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.rounding import micros_to_minutes, percent
from dockpulse.functions.timecols import MICROS_PER_SECOND, micros_between
from dockpulse.operators.episodes import MAX_GAP_MIN, episode_markers
from dockpulse.operators.reports import since
from dockpulse.operators.staging import READING_KEY, by_station_day
from dockpulse.sources import schemas


def orphan_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with stored readings but no information row.

    Readings are reduced to one row per station before the anti join, so the
    join moves per-station rows only.
    """
    per_station = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_ts"))
    return (per_station.join(stations.select("station_id"), "station_id", "left_anti")
            .select("station_id", F.col("n_readings").cast("long").alias("n_readings"),
                    "first_ts", "last_ts"))


def namesake_stations(stations: DataFrame) -> DataFrame:
    """Staged names held by two or more stations, with the sorted ids."""
    return (stations.where(F.col("station_name").isNotNull())
            .groupBy("station_name")
            .agg(F.count_distinct("station_id").alias("n_stations"),
                 F.sort_array(F.collect_set("station_id")).alias("station_ids"))
            .where(F.col("n_stations") >= 2)
            .select("station_name", F.col("n_stations").cast("long").alias("n_stations"),
                    "station_ids"))


def duplicate_key_conflicts(status_rows: DataFrame) -> DataFrame:
    """Reading keys that landed with more than one distinct set of values.

    NULL equals NULL when values are compared. Keys landed repeatedly with
    identical values give no row.

    The rows of a key are sorted by their values, so that each change begins a
    version. Files are only counted for the keys in conflict.
    """
    columns = schemas.READING_VALUE_COLUMNS
    rows = by_station_day(status_rows.select(*READING_KEY, *columns, "batch_id"))
    of_key = Window.partitionBy(*READING_KEY, "_day")
    values = F.struct(*columns)
    # The first row of a key follows none, and NULL differs from every struct.
    is_new = ~values.eqNullSafe(F.lag(values).over(of_key.orderBy(*columns)))
    versions = (rows.withColumn("_is_new", is_new.cast("int"))
                .withColumn("n_versions", F.sum("_is_new").over(of_key)))
    return (versions.where(F.col("n_versions") > 1)
            .groupBy(*READING_KEY, "n_versions")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("batch_id").alias("n_batches"))
            .select("snapshot_ts", "station_id",
                    *[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_versions", "n_batches")]))


def snapshot_landing_profile(status_rows: DataFrame) -> DataFrame:
    """Per feed snapshot: files, rows and stations carrying it, and its landing span."""
    agg = status_rows.groupBy("snapshot_ts").agg(
        F.count_distinct("batch_id").alias("n_batches"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    return agg.select(
        "snapshot_ts",
        *[F.col(c).cast("long").alias(c) for c in ("n_batches", "n_rows", "n_stations")],
        "first_landed", "last_landed",
        F.floor(micros_between("snapshot_ts", "last_landed") / F.lit(MICROS_PER_SECOND))
         .cast("long").alias("max_delay_s"))


def episode_hour_reconciliation(hourly: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per station: outage readings in the hourly fact against readings in episodes.

    Both sides are summed per station and stacked, so stations present on one
    side only come out with 0 on the other, without an outer join.
    """
    zero = F.lit(0).cast("long")
    h = hourly.groupBy("station_id").agg(F.sum("n_outage").cast("long").alias("hour_outage")) \
              .withColumn("episode_readings", zero)
    e = episodes.groupBy("station_id").agg(F.sum("n_readings").cast("long").alias("episode_readings")) \
                .withColumn("hour_outage", zero)
    both = h.unionByName(e).groupBy("station_id").agg(
        F.sum("hour_outage").cast("long").alias("hour_outage"),
        F.sum("episode_readings").cast("long").alias("episode_readings"))
    return both.withColumn("matches", F.col("hour_outage") == F.col("episode_readings"))


def collection_gaps(readings: DataFrame, start, max_gap_min: int = MAX_GAP_MIN) -> DataFrame:
    """Holes in the collection since ``start``: consecutive snapshots more than ``max_gap_min`` apart.

    These are the breaks between collection bursts, where episodes are cut and a
    stalled collector shows. ``gap_min`` is rounded exactly, half up, to 1 place.
    """
    snaps = (since(readings, "snapshot_ts", start).select("snapshot_ts").distinct()
             .select(F.lit("network").alias("station_id"), "snapshot_ts",
                     F.lit(True).alias("is_outage")))
    marks = episode_markers(snaps, max_gap_min=max_gap_min)
    return (marks.where((F.col("episode_start") == 1) & F.col("prev_ts").isNotNull())
            .select(F.col("prev_ts").alias("gap_start"), F.col("snapshot_ts").alias("gap_end"),
                    micros_to_minutes(micros_between("prev_ts", "snapshot_ts"), 1).alias("gap_min")))


def station_capacity_drift(states: DataFrame, stations: DataFrame, start) -> DataFrame:
    """Per station with a declared capacity: installed readings whose bikes + docks differ from it.

    Fewer active slots than the capacity points at docks out of order; more
    points at a stale station table. One row per station with at least one
    installed reading since ``start``.
    """
    declared = stations.where(F.col("capacity").isNotNull()).select("station_id", "capacity")
    agg = (since(states, "snapshot_ts", start).where(F.col("installed"))
           .join(declared, "station_id")
           .groupBy("station_id", "capacity")
           .agg(F.count(F.lit(1)).alias("n_readings"),
                F.count_if(F.col("active_slots") < F.col("capacity")).alias("n_below"),
                F.count_if(F.col("active_slots") > F.col("capacity")).alias("n_above"),
                F.max("active_slots").alias("max_active_slots")))
    return agg.select(
        "station_id", F.col("capacity").cast("int").alias("capacity"),
        *[F.col(c).cast("long").alias(c) for c in ("n_readings", "n_below", "n_above")],
        F.col("max_active_slots").cast("int").alias("max_active_slots"),
        percent("n_below", "n_readings", 2).alias("below_pct"))
