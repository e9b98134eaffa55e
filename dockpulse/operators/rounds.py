"""Reports that plan rebalancing rounds and maintenance.

They answer where and when a van should go, which outages really cost trips,
and which stations look broken. ``start`` is an inclusive lower time bound.
Rounding is exact and half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.rounding import (
    mean_of_rounded,
    micros_to_minutes,
    percent,
    signed_half_up_ratio,
    to_units,
)
from dockpulse.functions.timecols import local_time, micros_between, utc_hour_of_day
from dockpulse.operators.reports import since

EARTH_RADIUS_M = 6_371_000
WALK_M = 500
METRES_PER_DEGREE = 111_000  # a little less than the true length, so cells are never too small


def standstill_stations(readings: DataFrame, dim: DataFrame, start) -> DataFrame:
    """How long each station's counters have stood still, up to its latest in-scope reading.

    The latest counters come first, then the last reading that differs from
    them; the run is what follows. These are aggregates, so a station with a
    long history is never gathered in one task.
    """
    rows = since(readings, "snapshot_ts", start).select("station_id", "snapshot_ts", "bikes", "docks", "last_reported")
    latest = (rows.groupBy("station_id").agg(F.max_by(F.struct("bikes", "docks"), "snapshot_ts").alias("_now")))
    marked = rows.join(latest, "station_id")
    differs = (F.col("bikes") != F.col("_now.bikes")) | (F.col("docks") != F.col("_now.docks"))
    moved = marked.where(differs).groupBy("station_id").agg(F.max("snapshot_ts").alias("_moved_ts"))
    run = (marked.join(moved, "station_id", "left")
           .where(F.col("_moved_ts").isNull() | (F.col("snapshot_ts") > F.col("_moved_ts")))
           .groupBy("station_id", "bikes", "docks")
           .agg(F.min("snapshot_ts").alias("since_ts"), F.max("snapshot_ts").alias("last_ts"),
                F.count(F.lit(1)).alias("n_readings"),
                F.count_distinct("last_reported").alias("n_published_states")))
    return (run.join(dim.select("station_id", "station_name"), "station_id", "left")
            .select("station_id", "station_name", "bikes", "docks", "since_ts", "last_ts", "n_readings",
                    "n_published_states",
                    micros_to_minutes(micros_between("since_ts", "last_ts"), 1).alias("still_min")))


def profile_regularity(hourly: DataFrame, start, time_zone: str = "Europe/Brussels") -> DataFrame:
    """Network rates per local hour, weekdays against weekends, with their spread over days.

    Each local date and hour has one daily rate, the mean of its stations'
    hourly rates. A profile that rests on one odd day shows a wide spread.
    """
    daily = (since(hourly, "hour_ts", start).withColumn("_local", local_time(hourly, "hour_ts", time_zone))
             .groupBy(F.to_date("_local").alias("_date"), F.hour("_local").alias("hour_of_day"))
             .agg(mean_of_rounded("empty_pct", 2, 2).alias("_empty"), mean_of_rounded("full_pct", 2, 2).alias("_full")))
    spread = [c for name in ("empty", "full") for c in (
        mean_of_rounded(f"_{name}", 2, 2).alias(f"{name}_pct"),
        F.min(f"_{name}").alias(f"{name}_low"), F.max(f"_{name}").alias(f"{name}_high"))]
    return (daily.groupBy((F.weekday("_date") >= 5).alias("is_weekend"), "hour_of_day")
            .agg(F.count(F.lit(1)).alias("n_days"), *spread))


def station_rebalancing_sheet(hourly: DataFrame, dim: DataFrame, start, min_share_pct: float = 50) -> DataFrame:
    """Stations to visit at each hour of day, in order, with the bikes to add or remove.

    A station is listed at the hours where at least ``min_share_pct`` percent
    of its days saw an outage. ``bikes_to_move`` brings it to half its
    capacity: positive adds bikes, negative removes them. Stations that need
    none are left out; an unknown capacity gives NULL.
    """
    units = F.sum(to_units("avg_bikes", 2))
    hours = (since(hourly, "hour_ts", start)
             .groupBy("station_id", utc_hour_of_day("hour_ts").alias("hour_of_day"))
             .agg(F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("n_outage") > 0).alias("_outage_days"),
                  mean_of_rounded("outage_pct", 2, 1).alias("outage_pct"), units.alias("_bikes")))
    hundredths = F.col("n_days") * F.lit(100)
    # capacity / 2 - bikes / (100 n), over the common denominator 100 n * 2
    missing = F.col("capacity").cast("long") * hundredths - F.col("_bikes") * F.lit(2)
    sheet = (hours.where(F.col("_outage_days") * 100 >= F.col("n_days") * F.lit(min_share_pct))
             .join(dim.select("station_id", "station_name", "capacity"), "station_id", "left")
             .withColumn("mean_bikes", signed_half_up_ratio("_bikes", hundredths, 1))
             .withColumn("bikes_to_move", F.when(
                 F.col("capacity") > 0, signed_half_up_ratio(missing, hundredths * F.lit(2), 0)).cast("int"))
             .where(F.col("bikes_to_move").isNull() | (F.col("bikes_to_move") != 0)))
    # One row per station and hour of day, so a window holds at most every station once.
    visit = Window.partitionBy("hour_of_day").orderBy(F.col("outage_pct").desc(), "station_id")
    return sheet.select("hour_of_day", F.row_number().over(visit).alias("visit_order"), "station_id", "station_name",
                        "capacity", "n_days", "outage_pct", "mean_bikes", "bikes_to_move")


def distance_m(lat_a, lon_a, lat_b, lon_b):
    """Great-circle distance in metres (haversine)."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _columns_of(band, height_deg: float):
    """Number of cells around the globe in a band of latitude, each at least a radius wide."""
    edge = F.least((F.abs(band) + 2) * F.lit(height_deg), F.lit(90.0))
    return F.greatest(F.floor(F.lit(360 / height_deg) * F.cos(F.radians(edge))), F.lit(1))


def _column(longitude, columns):
    return F.pmod(F.floor((F.col(longitude) + 180) / 360 * columns), columns)


def neighbour_stations(stations: DataFrame, radius_m: float) -> DataFrame:
    """Pairs ``(station_id, other_id)`` of different stations at most ``radius_m`` metres apart.

    Stations meet in cells about as wide as the radius: each looks into its
    own cell and the eight around it, also across the 180th meridian.
    """
    height_deg = max(radius_m, 1.0) / METRES_PER_DEGREE
    band = F.floor(F.col("latitude") / F.lit(height_deg))
    beside = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: F.pmod(
        _column("longitude", F.col("_columns")) + step, F.col("_columns"))))
    here = (stations.select("station_id", "latitude", "longitude",
                            F.explode(F.array(band - 1, band, band + 1)).alias("_band"))
            .withColumn("_columns", _columns_of(F.col("_band"), height_deg))
            .withColumn("_cell", F.explode(beside)))
    there = stations.select(F.col("station_id").alias("other_id"), F.col("latitude").alias("_lat"),
                            F.col("longitude").alias("_lon"), band.alias("_band"),
                            _column("longitude", _columns_of(band, height_deg)).alias("_cell"))
    near = distance_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")) <= F.lit(radius_m)
    return (here.join(there, ["_band", "_cell"]).where((F.col("station_id") != F.col("other_id")) & near)
            .select("station_id", "other_id"))


def outages_without_alternative(readings: DataFrame, dim: DataFrame, start, radius_m: float = WALK_M) -> DataFrame:
    """Per station: outage readings at which no station within walking distance could help.

    An empty station is helped by a neighbour with a bike at the same
    snapshot, a full one by a neighbour with a free dock. Stations without a
    position are left out.
    """
    placed = dim.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rows = (since(readings, "snapshot_ts", start).join(placed.select("station_id"), "station_id", "left_semi")
            .select("station_id", "snapshot_ts", "bikes", "docks", "is_empty", "is_outage"))
    totals = (rows.groupBy("station_id")
              .agg(F.count(F.lit(1)).alias("n_readings"), F.count_if("is_outage").alias("n_outage")))
    pairs = neighbour_stations(placed.join(totals.select("station_id"), "station_id", "left_semi"), radius_m)
    offers = rows.select(F.col("station_id").alias("other_id"), "snapshot_ts",
                         (F.col("bikes") > 0).alias("_bike"), (F.col("docks") > 0).alias("_dock"))
    helped = (rows.where("is_outage").select("station_id", "snapshot_ts", "is_empty").join(pairs, "station_id")
              .join(offers, ["other_id", "snapshot_ts"])
              .where(F.when(F.col("is_empty"), F.col("_bike")).otherwise(F.col("_dock")))
              .select("station_id", "snapshot_ts").distinct()
              .groupBy("station_id").agg(F.count(F.lit(1)).alias("_helped")))
    neighbours = pairs.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_neighbours"))
    stranded = F.col("n_outage") - F.coalesce("_helped", F.lit(0))
    return (totals.join(neighbours, "station_id", "left").join(helped, "station_id", "left")
            .select("station_id", F.coalesce("n_neighbours", F.lit(0)).cast("long").alias("n_neighbours"),
                    "n_readings", "n_outage", stranded.cast("long").alias("n_stranded"),
                    percent(stranded, "n_readings", 2).alias("stranded_pct")))
