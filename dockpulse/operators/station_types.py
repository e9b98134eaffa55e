"""Groups of stations that fill and drain alike over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.timecols import utc_hour_of_day
from dockpulse.operators.reports import since

TYPES = 4
STARTS = 10  # the best of so many runs is kept, as one run may end in a poor division


def fill_profiles(hourly: DataFrame, start) -> DataFrame:
    """``station_id, profile``: how full each station is at each hour of day (UTC) that occurs, from 0 to 1.

    ``profile`` is a map from hour to mean fill. An hour at which a station has
    no readings gets the mean of its other hours.
    """
    fill = F.try_divide("avg_bikes", F.col("avg_bikes") + F.col("avg_docks"))
    means = (since(hourly, "hour_ts", start).groupBy("station_id", utc_hour_of_day("hour_ts").alias("_hour"))
             .agg(F.avg(fill).alias("_fill")).where(F.col("_fill").isNotNull()))
    own = means.groupBy("station_id").agg(F.map_from_entries(F.collect_list(F.struct("_hour", "_fill"))).alias("_own"),
                                          F.avg("_fill").alias("_mean"))
    hours = means.agg(F.sort_array(F.collect_set("_hour")).alias("_hours"))  # one row of at most 24 hours
    return own.join(F.broadcast(hours)).select("station_id", F.map_from_arrays("_hours", F.transform(
        "_hours", lambda h: F.coalesce(F.try_element_at("_own", h), "_mean"))).alias("profile"))


def station_types(profiles: DataFrame, k: int = TYPES) -> DataFrame:
    """``station_id, station_type, profile`` with types from 1 to ``k``, by least squared distance.

    ``profiles`` is read many times and should be a stored table.
    """
    points = profiles.withColumn("_point", array_to_vector(F.map_values("profile")))
    if points.isEmpty():
        return profiles.select("station_id", F.lit(None).cast("int").alias("station_type"), "profile")
    means = KMeans(k=k, featuresCol="_point", predictionCol="_type", maxIter=100, tol=1e-6)
    best = min((means.copy({means.seed: seed}).fit(points) for seed in range(STARTS)),
               key=lambda fitted: fitted.summary.trainingCost)
    return best.transform(points).select("station_id", (F.col("_type") + 1).cast("int").alias("station_type"), "profile")


def type_profiles(typed: DataFrame) -> DataFrame:
    """The centre of every type as a daily profile: ``station_type, hour_of_day, fill, n_stations``."""
    return (typed.select("station_type", F.explode("profile").alias("hour_of_day", "fill"))
            .groupBy("station_type", "hour_of_day")
            .agg(F.avg("fill").alias("fill"), F.count(F.lit(1)).alias("n_stations")))
