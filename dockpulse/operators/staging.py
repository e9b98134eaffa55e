"""Keyed readings and the two staging layers.

``stored_readings`` gives the readings table its key: one row per
``(snapshot_ts, station_id)``, the first landed copy winning. ``status_states``
cleans counters and flags and classes each reading; ``station_staging`` renames
the station table and strips the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import utc_date
from dockpulse.sources import schemas

READING_KEY = ["snapshot_ts", "station_id"]
ARRIVAL_ORDER = ["landed_at", "batch_id", "pos"]

#: Columns of readings from those that hardly change to those that change with every snapshot.
BY_CHANGE = ["is_installed", "is_renting", "is_returning", "last_reported", "num_bikes_mecha", "num_bikes_ebike",
             "num_bikes_total", "num_docks_available", "pos", "snapshot_ts", "landed_at", "batch_id", "file_id"]


def compact(rows: DataFrame) -> DataFrame:
    """``rows`` with their columns in the order of :data:`BY_CHANGE`, any others first.

    Values that change together lie side by side, so more of each row repeats an
    earlier one in one piece. Shuffled readings then take about a quarter less.
    """
    return rows.select(*sorted(rows.columns, key=lambda c: BY_CHANGE.index(c) if c in BY_CHANGE else -1))


def by_station_day(rows: DataFrame) -> DataFrame:
    """``rows`` with their UTC date as ``_day``, those of one station and day brought together.

    A station changes little from one snapshot to the next, so its rows compress
    well side by side: they take about two thirds of the shuffle that rows spread
    by snapshot and station do. Nothing is sorted before the shuffle.
    """
    return compact(rows.withColumn("_day", utc_date("snapshot_ts"))).repartition("station_id", "_day")


def first_arrival(rows: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """One row per reading key: the values of the row that is least in ``order``.

    Only columns that the caller goes on to use are shuffled. Copies of a key are
    sorted, which may spill, and never held in memory together. The rows come out
    by station and time, so what is written or shuffled next compresses well too.
    """
    first = Window.partitionBy("station_id", "_day", "snapshot_ts").orderBy(*order)
    wanted = list(dict.fromkeys(READING_KEY + values))
    return (by_station_day(rows.select(*dict.fromkeys(wanted + order)))
            .withColumn("_place", F.row_number().over(first))
            .where(F.col("_place") == 1)
            .select(*wanted))


def stored_readings(status_rows: DataFrame) -> DataFrame:
    """The keyed readings table from landed station rows (first write wins).

    Arrival order is ``landed_at``, then ``batch_id``, then ``pos``; whole-row
    repeats collapse to one. NULL values are kept.
    """
    keyed = first_arrival(status_rows, ARRIVAL_ORDER, schemas.READING_VALUE_COLUMNS)
    return keyed.select(*schemas.READING_COLUMNS)


def status_states(readings: DataFrame) -> DataFrame:
    """Staged readings: cleaned counters, boolean flags and the reading's class.

    NULL counters become 0 and NULL flags stay NULL, so ``is_operating`` follows
    three-valued logic. A NULL bike count with free docks is empty; 0 bikes and
    0 docks is empty, full and in outage, but not operating. Counters whose sum
    is out of range give no ``active_slots``. No row is dropped.
    """
    bikes = F.coalesce(F.col("num_bikes_total"), F.lit(0))
    docks = F.coalesce(F.col("num_docks_available"), F.lit(0))
    staged = readings.select(
        "snapshot_ts",
        "station_id",
        bikes.cast("int").alias("bikes"),
        F.coalesce(F.col("num_bikes_mecha"), F.lit(0)).cast("int").alias("bikes_mechanical"),
        F.coalesce(F.col("num_bikes_ebike"), F.lit(0)).cast("int").alias("bikes_electric"),
        docks.cast("int").alias("docks"),
        (F.col("is_installed") == 1).alias("installed"),
        (F.col("is_renting") == 1).alias("accepts_rentals"),
        (F.col("is_returning") == 1).alias("accepts_returns"),
        "last_reported",
    )
    staged = staged.withColumn("active_slots", F.try_add("bikes", "docks"))
    staged = staged.withColumn("in_service", F.col("active_slots") > 0)
    return staged.withColumns(
        {
            "is_operating": F.col("installed") & F.col("accepts_rentals")
            & F.col("accepts_returns") & F.col("in_service"),
            "is_empty": F.col("bikes") == 0,
            "is_full": F.col("docks") == 0,
        }
    ).withColumn("is_outage", F.col("is_empty") | F.col("is_full"))


def strip_spaces(c) -> F.Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def station_staging(stations: DataFrame) -> DataFrame:
    """Staged stations: renamed columns and names stripped of surrounding spaces."""
    return stations.select(
        "station_id",
        "station_code",
        strip_spaces("name").alias("station_name"),
        F.col("lat").cast("double").alias("latitude"),
        F.col("lon").cast("double").alias("longitude"),
        F.col("capacity").cast("int").alias("capacity"),
        F.col("loaded_at").alias("updated_at"),
    )
