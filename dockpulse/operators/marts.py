"""Station dimension, the in-scope gate and the hourly fact.

Both facts count only *in-scope* readings: operating readings of stations
that are active, i.e. that have once had a bike and once had a free dock.
The dimension is one row per station; joins against it are left to the
planner, which broadcasts it when its measured size allows and shuffles
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.rounding import percent, signed_half_up_ratio
from dockpulse.functions.timecols import utc_hour

STATE_COLUMNS = [
    "snapshot_ts", "station_id", "bikes", "bikes_mechanical", "bikes_electric", "docks",
    "installed", "accepts_rentals", "accepts_returns", "last_reported", "active_slots",
    "in_service", "is_operating", "is_empty", "is_full", "is_outage",
]


def station_activity(states: DataFrame) -> DataFrame:
    """Per station over all history: installed readings and the largest counters seen.

    Rows whose ``installed`` is false or NULL are ignored; stations with no
    installed reading get no row.
    """
    return (states.where(F.col("installed"))
                  .groupBy("station_id")
                  .agg(F.count(F.lit(1)).alias("n_readings"),
                       F.max("bikes").alias("max_bikes"),
                       F.max("docks").alias("max_docks")))


def station_dimension(stations: DataFrame, activity: DataFrame) -> DataFrame:
    """Staged stations plus activity measures and ``is_active``.

    ``is_active`` = the station once had a bike and once had a free dock, not
    necessarily at the same time. Stations without readings are kept with 0.
    """
    joined = stations.join(activity, "station_id", "left")
    return joined.select(
        "station_id",
        "station_code",
        "station_name",
        "latitude",
        "longitude",
        "capacity",
        F.coalesce(F.col("n_readings"), F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce(F.col("max_bikes"), F.lit(0)).cast("int").alias("max_bikes"),
        F.coalesce(F.col("max_docks"), F.lit(0)).cast("int").alias("max_docks"),
    ).withColumn("is_active", (F.col("max_bikes") > 0) & (F.col("max_docks") > 0))


def active_stations(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_active")).select("station_id")


def in_scope_readings(states: DataFrame, dim: DataFrame) -> DataFrame:
    """Operating readings of active stations; unknown stations drop out silently."""
    return (states.where(F.col("is_operating"))
                  .join(active_stations(dim), "station_id", "left_semi")
                  .select(*STATE_COLUMNS))


def station_hour_rates(readings: DataFrame) -> DataFrame:
    """Hourly fact over in-scope readings: one row per station and UTC clock hour.

    Means and rates are rounded exactly, half up, to 2 places; rates are shares
    of readings, not of minutes. Hours without readings have no row.
    """
    grouped = (readings.withColumn("hour_ts", utc_hour("snapshot_ts"))
                       .groupBy("station_id", "hour_ts")
                       .agg(F.count(F.lit(1)).alias("n_readings"),
                            F.count_distinct("last_reported").alias("n_published_states"),
                            F.sum("bikes").alias("_sum_bikes"),
                            F.sum("docks").alias("_sum_docks"),
                            F.count_if(F.col("is_empty")).alias("n_empty"),
                            F.count_if(F.col("is_full")).alias("n_full"),
                            F.count_if(F.col("is_outage")).alias("n_outage")))
    return grouped.select(
        "station_id",
        "hour_ts",
        F.col("n_readings").cast("long").alias("n_readings"),
        F.col("n_published_states").cast("long").alias("n_published_states"),
        signed_half_up_ratio("_sum_bikes", "n_readings", 2).alias("avg_bikes"),
        signed_half_up_ratio("_sum_docks", "n_readings", 2).alias("avg_docks"),
        F.col("n_empty").cast("long").alias("n_empty"),
        F.col("n_full").cast("long").alias("n_full"),
        F.col("n_outage").cast("long").alias("n_outage"),
        percent("n_empty", "n_readings", 2).alias("empty_pct"),
        percent("n_full", "n_readings", 2).alias("full_pct"),
        percent("n_outage", "n_readings", 2).alias("outage_pct"),
    )


def station_hour_named(hourly: DataFrame, dim: DataFrame) -> DataFrame:
    """Hourly rows with the station name attached (inner join on the dimension)."""
    return (hourly.join(dim.select("station_id", "station_name"), "station_id")
                  .select("station_id", "hour_ts", "station_name", "n_readings",
                          "empty_pct", "full_pct", "outage_pct"))
