"""The exploration report job: five reports for one start time, as one table.

Coverage of the collection, oversampling, the station ranking, episode
durations and the hourly profile are computed on Spark and stacked as
``(report, position, row)`` with each row as JSON, so one small result
carries all five; :func:`print_reports` prints it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.operators import reports, staging
from dockpulse.plans.build import DIM, EPISODES, HOURLY, Build

REPORTS = ("collection_coverage", "oversampling_factor", "top_outage_stations",
           "episode_duration_stats", "hourly_outage_profile")


def _stack(name: str, df: DataFrame, order) -> DataFrame:
    """One report as ``(report, position, row)``; ``order`` gives the positions."""
    numbered = df.withColumn("position", F.row_number().over(
        Window.partitionBy(F.lit(name)).orderBy(*order)))
    return numbered.select(F.lit(name).alias("report"), F.col("position").cast("int"),
                           F.to_json(F.struct(*df.columns)).alias("row"))


def exploration_reports(readings: DataFrame, states: DataFrame, hourly: DataFrame, dim: DataFrame,
                        episodes: DataFrame, start) -> DataFrame:
    """The five reports since ``start`` as ``(report, position, row)``."""
    parts = [
        _stack("collection_coverage", reports.collection_coverage(readings, start),
               [F.col("n_snapshots")]),
        _stack("oversampling_factor", reports.oversampling_factor(states, start),
               [F.col("n_readings")]),
        _stack("top_outage_stations", reports.top_outage_stations(hourly, dim, start),
               [F.col("outage_pct").desc(), F.col("station_name").asc_nulls_last()]),
        _stack("episode_duration_stats", reports.episode_duration_stats(episodes, start),
               [F.col("outage_type").desc()]),
        _stack("hourly_outage_profile", reports.hourly_outage_profile(hourly, start),
               [F.col("hour_of_day")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _measures(name: str, df: DataFrame, item: str | None = None) -> DataFrame:
    """One report as ``(report, item, measure, value)``, a row for each value column."""
    types = dict(df.dtypes)
    value = {c: (F.unix_micros(c) / F.lit(1e6) if types[c] == "timestamp" else F.col(c)).cast("double")
             for c in df.columns if c != item}
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), v.alias("value")) for c, v in value.items()])
    label = F.col(item).cast("string") if item else F.lit("")
    return df.select(F.lit(name).alias("report"), label.alias("item"), F.explode(pairs).alias("_m")).select(
        "report", "item", "_m.measure", "_m.value")


def reports_from_build(done: Build, readings: DataFrame, start) -> DataFrame:
    """The five reports since ``start``, read from the stored tables of a finished build.

    The dimension and both facts are read as they are. ``readings`` are the
    stored readings, which coverage and oversampling count.
    """
    spark = readings.sparkSession
    dim, hourly, episodes = (done.table(spark, name) for name in (DIM, HOURLY, EPISODES))
    parts = [
        _measures("collection_coverage", reports.collection_coverage(readings, start)),
        _measures("oversampling_factor", reports.oversampling_factor(staging.status_states(readings), start)),
        _measures("top_outage_stations", reports.top_outage_stations(hourly, dim, start), "station_name"),
        _measures("episode_duration_stats", reports.episode_duration_stats(episodes, start), "outage_type"),
        _measures("hourly_outage_profile", reports.hourly_outage_profile(hourly, start), "hour_of_day"),
    ]
    return reduce(DataFrame.unionByName, parts)


def print_reports(df: DataFrame) -> None:
    """Print the stacked reports, one block per report (the result is a few dozen rows)."""
    rows = sorted(df.collect(), key=lambda r: (REPORTS.index(r["report"]), r["position"]))
    current = None
    for r in rows:
        if r["report"] != current:
            current = r["report"]
            print(f"\n== {current}")
        print(r["row"])
