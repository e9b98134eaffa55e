"""Several bike-share networks side by side."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.rounding import mean_of_rounded, signed_half_up_ratio, to_units
from dockpulse.functions.timecols import local_time
from dockpulse.operators.reports import since


def network_comparison(networks: Mapping[str, tuple[str, DataFrame]], start) -> DataFrame:
    """Outage profiles by local hour of day, and how far each network is from the mean of all.

    ``networks`` gives each name a time zone and an hourly fact. A gap near 0 is
    a general habit, a wide one a local habit. Every network counts the same in
    the mean, whatever its size.
    """
    profiles = reduce(DataFrame.unionByName, (
        since(hourly, "hour_ts", start)
        .groupBy(F.lit(name).alias("network"), F.hour(local_time(hourly, "hour_ts", zone)).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n_station_hours"), mean_of_rounded("empty_pct", 2, 2).alias("empty_pct"),
             mean_of_rounded("full_pct", 2, 2).alias("full_pct"))
        for name, (zone, hourly) in networks.items()))
    # One row per network and hour of day.
    hour = Window.partitionBy("hour_of_day")
    n = F.count(F.lit(1)).over(hour)

    def gap(rate: str):
        units = to_units(rate, 2)
        return signed_half_up_ratio(units * n - F.sum(units).over(hour), n * F.lit(100), 2)

    return profiles.select("network", "hour_of_day", "n_station_hours", "empty_pct", "full_pct",
                           gap("empty_pct").alias("empty_gap"), gap("full_pct").alias("full_gap"))
