"""Declared data checks and the source freshness test.

Each ``check_*`` operator returns the violating rows (or values); a check
passes when it returns nothing. ``quality_report`` evaluates the 23 declared
checks of the model as one table of failure counts: row-level checks of one
table share a single aggregation pass, uniqueness checks are one grouped
count each, and the relationship check is an anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.timecols import MICROS_PER_SECOND, micros_between, ts_literal

WARN_HOURS = 3
ERROR_HOURS = 12
OUTAGE_TYPES = ("empty", "full")
RATE_COLUMNS = ("outage_pct", "empty_pct", "full_pct")


# ---------------------------------------------------------------- generic checks


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` seen more than once, with their row counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` seen more than once; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def out_of_range(col: str, lo=None, hi=None, inclusive: bool = True) -> Column:
    """True where a non-NULL value lies outside the bounds (NULL passes)."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < lo) if inclusive else (c <= lo))
    if hi is not None:
        bad = bad | ((c > hi) if inclusive else (c >= hi))
    return c.isNotNull() & bad


def check_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` lies outside ``[lo, hi]``; NULL passes."""
    return df.where(out_of_range(col, lo, hi, inclusive))


def not_accepted(col: str, values: Sequence[str]) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*values)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values``, with their counts."""
    return (df.where(not_accepted(col, values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n")))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no equal ``field`` in ``parent``."""
    keys = parent.select(F.col(field).alias(col))
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def source_freshness(df: DataFrame, col: str = "snapshot_ts", as_of=None,
                     warn_hours: int = WARN_HOURS, error_hours: int = ERROR_HOURS) -> DataFrame:
    """Age of the newest ``col`` at ``as_of`` (default: now) and its status.

    ``error`` beyond ``error_hours``, else ``warn`` beyond ``warn_hours``, else
    ``pass``; exactly 3:00:00 passes and exactly 12:00:00 warns. An empty table
    is ``error``.
    """
    now = F.current_timestamp() if as_of is None else ts_literal(as_of)
    agg = df.agg(F.max(col).alias("max_ts"))
    age_us = micros_between(F.col("max_ts"), now)
    return agg.select(
        "max_ts",
        (age_us / F.lit(MICROS_PER_SECOND)).cast("double").alias("age_s"),
        F.when(F.col("max_ts").isNull(), F.lit("error"))
         .when(age_us > F.lit(error_hours * 3600 * MICROS_PER_SECOND), F.lit("error"))
         .when(age_us > F.lit(warn_hours * 3600 * MICROS_PER_SECOND), F.lit("warn"))
         .otherwise(F.lit("pass")).alias("status"))


# ---------------------------------------------------------------- the declared checks

# Logical table names of the model, as the checks name them.
RAW_STATUS = "raw_station_status"
RAW_INFORMATION = "raw_station_information"
STATUS = "status"
STATION = "station"
DIM = "dim_station"
HOURLY = "fct_station_hour"
EPISODES = "fct_outage_episode"

NOT_NULL = {
    RAW_STATUS: ["snapshot_ts", "station_id"],
    RAW_INFORMATION: ["station_id"],
    STATUS: ["snapshot_ts", "station_id"],
    STATION: ["station_id", "station_name"],
    DIM: ["station_id", "station_name"],
    HOURLY: ["station_id", "hour_ts"],
    EPISODES: ["station_id"],
}
UNIQUE = {RAW_INFORMATION: "station_id", STATION: "station_id", DIM: "station_id"}
RANGES = {
    STATUS: [("bikes", 0, None)],
    HOURLY: [(c, 0, 100) for c in RATE_COLUMNS],
    EPISODES: [("duration_min", 0, None)],
}


def _result(table: str, check: str, column: str, n: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.lit(column).alias("column_name"), n.cast("long").alias("n_failures"))


def _row_checks(df: DataFrame, table: str) -> DataFrame:
    """All not-null, range and accepted-value checks of one table in one pass."""
    results = []
    for c in NOT_NULL.get(table, []):
        results.append(_result(table, "not_null", c, F.count_if(F.col(c).isNull())))
    for c, lo, hi in RANGES.get(table, []):
        results.append(_result(table, "accepted_range", c, F.count_if(out_of_range(c, lo, hi))))
    if table == EPISODES:
        results.append(_result(table, "accepted_values", "outage_type",
                               F.count_distinct(F.when(not_accepted("outage_type", OUTAGE_TYPES),
                                                       F.col("outage_type")))))
    return df.agg(F.array(*results).alias("_r")).select(F.explode("_r").alias("_r")).select("_r.*")


def _one(table: str, check: str, column: str, counted: DataFrame) -> DataFrame:
    return counted.agg(F.count(F.lit(1)).alias("n")).select(
        _result(table, check, column, F.col("n")).alias("_r")).select("_r.*")


def quality_report(tables: dict[str, DataFrame], only: Sequence[str] | None = None) -> DataFrame:
    """The 23 declared checks as ``(table_name, check_name, column_name, n_failures, passed)``.

    ``tables`` maps the logical names (``raw_station_status``, ...,
    ``fct_outage_episode``) to DataFrames. ``n_failures`` counts NULL rows,
    values or combinations seen twice or more, child rows without parent, rows
    out of range, or distinct values not accepted. ``only`` restricts the
    report to the checks of some tables.
    """
    wanted = set(NOT_NULL) if only is None else set(only)
    parts = [_row_checks(tables[t], t) for t in NOT_NULL if t in wanted]
    for t, c in UNIQUE.items():
        if t in wanted:
            parts.append(_one(t, "unique", c, check_unique(tables[t], c)))
    if HOURLY in wanted:
        parts.append(_one(HOURLY, "unique_combination", "station_id,hour_ts",
                          check_unique_combination(tables[HOURLY], ["station_id", "hour_ts"])))
        parts.append(_one(HOURLY, "relationship", "station_id",
                          check_relationship(tables[HOURLY], "station_id", tables[DIM], "station_id")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("n_failures") == 0)


# ---------------------------------------------------------------- single-check reports


def dimension_missing_names(dim: DataFrame) -> DataFrame:
    """Dimension stations without a name (a name of spaces only is not NULL)."""
    return check_not_null(dim, "station_name").select(
        "station_id", "station_code", "station_name", "n_readings", "is_active")


def duplicate_station_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, station_id, n)`` for station ids repeated in the station tables."""
    parts = [check_unique(tables[t], "station_id").select(
        F.lit(t).alias("table_name"), "station_id", F.col("n").cast("long").alias("n"))
        for t in UNIQUE]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_station_hours(hourly: DataFrame) -> DataFrame:
    return check_unique_combination(hourly, ["station_id", "hour_ts"]).select(
        "station_id", "hour_ts", F.col("n").cast("long").alias("n"))


def value_range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, value, n)`` for values outside their declared bounds."""
    parts = []
    for t, checks in RANGES.items():
        for c, lo, hi in checks:
            parts.append(check_range(tables[t], c, lo, hi)
                         .groupBy(F.col(c).cast("double").alias("value"))
                         .agg(F.count(F.lit(1)).cast("long").alias("n"))
                         .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                 "value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outage_type_violations(episodes: DataFrame) -> DataFrame:
    return check_accepted_values(episodes, "outage_type", OUTAGE_TYPES).select(
        "outage_type", F.col("n").cast("long").alias("n"))


def unknown_hour_stations(hourly: DataFrame, dim: DataFrame) -> DataFrame:
    """Stations of the hourly fact missing from the dimension, with their row counts."""
    return (check_relationship(hourly, "station_id", dim, "station_id")
            .groupBy("station_id").agg(F.count(F.lit(1)).cast("long").alias("n")))
