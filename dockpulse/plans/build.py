"""The model build: staging views, the station dimension, then both facts.

Mirrors a full-refresh build: staging is lazy (temporary views over the
stored tables), the dimension is written first and read back so both facts
share one computed copy, then the hourly fact and the episode fact are
written, each overwriting the previous build. The declared data checks run
over the written tables afterwards and are written beside them.

With ``skip_failed_dependants`` the checks run layer by layer instead, and a
failing check skips what depends on its table: a failure on the stored or
staged tables skips the dimension and both facts, a failure on the dimension
skips both facts. Skipped tables are not written and have no checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators import episodes, marts, quality, staging

DIM = "dim_station"
HOURLY = "fct_station_hour"
EPISODES = "fct_outage_episode"
REPORT = "quality_report"


SOURCES = (quality.RAW_STATUS, quality.RAW_INFORMATION, quality.STATUS, quality.STATION)


@dataclass
class Build:
    """Paths of one build's tables."""

    warehouse: str
    written: tuple[str, ...] = (DIM, HOURLY, EPISODES)

    def path(self, name: str) -> str:
        return f"{self.warehouse.rstrip('/')}/marts/{name}"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def counts(self, spark: SparkSession) -> DataFrame:
        """``(table_name, n_rows)`` of the three marts, counted from the written files."""
        parts = [self.table(spark, n).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
                 .select(F.lit(n).alias("table_name"), "n_rows") for n in self.written]
        out = spark.createDataFrame([], "table_name string, n_rows bigint")
        for p in parts:
            out = out.unionByName(p)
        return out


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _failed(report: DataFrame) -> bool:
    return not report.where(~F.col("passed")).limit(1).isEmpty()


def build_marts(readings: DataFrame, station_table: DataFrame, warehouse: str,
                view_prefix: str = "", skip_failed_dependants: bool = False) -> Build:
    """Rebuild every model from the keyed readings and the station table.

    ``readings`` has the raw readings columns, ``station_table`` the stored
    station columns. The result does not depend on earlier builds: every
    table is recomputed and overwritten.
    """
    spark = readings.sparkSession
    build = Build(warehouse)
    states = staging.status_states(readings)
    stations = staging.station_staging(station_table)
    states.createOrReplaceTempView(f"{view_prefix}status")
    stations.createOrReplaceTempView(f"{view_prefix}station")

    tables = {
        quality.RAW_STATUS: readings,
        quality.RAW_INFORMATION: station_table,
        quality.STATUS: states,
        quality.STATION: stations,
    }
    reports = []
    if skip_failed_dependants:
        reports.append(quality.quality_report(tables, SOURCES))
        if _failed(reports[-1]):
            return _finish(build, reports, ())

    dim = marts.station_dimension(stations, marts.station_activity(states))
    _write(dim, build.path(DIM))
    tables[quality.DIM] = dim = build.table(spark, DIM)
    if skip_failed_dependants:
        reports.append(quality.quality_report(tables, [quality.DIM]))
        if _failed(reports[-1]):
            return _finish(build, reports, (DIM,))

    in_scope = marts.in_scope_readings(states, dim)
    _write(marts.station_hour_rates(in_scope), build.path(HOURLY))
    _write(episodes.episodes_from_readings(in_scope), build.path(EPISODES))
    tables[quality.HOURLY] = build.table(spark, HOURLY)
    tables[quality.EPISODES] = build.table(spark, EPISODES)
    if skip_failed_dependants:
        reports.append(quality.quality_report(tables, [quality.HOURLY, quality.EPISODES]))
    else:
        reports.append(quality.quality_report(tables))
    return _finish(build, reports, (DIM, HOURLY, EPISODES))


def _finish(build: Build, reports: list[DataFrame], written: tuple[str, ...]) -> Build:
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    _write(report.coalesce(1), build.path(REPORT))
    build.written = written
    return build
