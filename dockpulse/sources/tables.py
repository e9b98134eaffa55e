"""Reading and writing the stored tables.

Input folders hold one Parquet table per name (``<root>/<name>.parquet``, a
file or a folder). The tables this package writes live under a warehouse
root that the caller names:

* collected tables are append-only. Each run writes a folder of its own
  (``<table>/run=<id>``), so runs may overlap; copies of a key carry their
  arrival, and readers take the one that the arrival order favours. Readings
  are partitioned by ``snapshot_date``, so an ingest only reads the dates it lands;
* tables derived from them are written as numbered versions
  (``<table>/version=000001``); a new version never overwrites the one being
  read, and readers take the newest version that finished (``_SUCCESS``);
* large derived tables are replaced day by day. The rows of a day lie in the
  folder of the run that wrote them, and a small versioned index names the
  run of each day, so readers see all days of a change or none.

Nothing here deletes data.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from dockpulse.functions.timecols import utc_date
from dockpulse.operators.staging import compact, first_arrival
from dockpulse.sources import schemas

SNAPSHOT_DATE = "snapshot_date"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without one


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the input table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema`` (by name)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


# ---------------------------------------------------------------- versions

VERSION_PREFIX = "version="


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    found = []
    for child in list_children(spark, table_dir):
        if child.startswith(VERSION_PREFIX):
            digits = child[len(VERSION_PREFIX):]
            if digits.isdigit() and path_exists(spark, f"{table_dir}/{child}/_SUCCESS"):
                found.append(int(digits))
    return sorted(found)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return f"{table_dir}/{VERSION_PREFIX}{versions[-1]:06d}"


def read_versioned(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Newest complete version of a versioned table, or an empty frame."""
    path = latest_version_path(spark, table_dir)
    if path is None:
        return empty_frame(spark, schema)
    return conform(spark.read.parquet(path), schema)


def write_new_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of ``table_dir`` and return its path.

    The version being read is left in place, so a job may read version n and
    write version n + 1 of the same table.
    """
    spark = df.sparkSession
    versions = _versions(spark, table_dir)
    # Skip numbers left behind by runs that did not finish.
    taken = {int(c[len(VERSION_PREFIX):]) for c in list_children(spark, table_dir)
             if c.startswith(VERSION_PREFIX) and c[len(VERSION_PREFIX):].isdigit()}
    nxt = max(taken | set(versions) | {0}) + 1
    path = f"{table_dir}/{VERSION_PREFIX}{nxt:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


# ---------------------------------------------------------------- tables replaced by day

DAY_INDEX = StructType([StructField("day", DateType()), StructField("run", StringType())])


def _day_index(spark: SparkSession, table_dir: str) -> dict[date, str]:
    """The run that wrote each day of the table: one entry per calendar day."""
    return {r.day: r.run for r in read_versioned(spark, f"{table_dir}/days", DAY_INDEX).collect()}


def has_days(spark: SparkSession, table_dir: str) -> bool:
    """Whether the table was ever written, be it without rows."""
    return latest_version_path(spark, f"{table_dir}/days") is not None


def read_days(spark: SparkSession, table_dir: str, schema: StructType, days: set[date] | None = None) -> DataFrame:
    """The rows of a table replaced by day, of all ``days`` unless some are named."""
    paths = [f"{table_dir}/rows/{run}/day={day}" for day, run in sorted(_day_index(spark, table_dir).items())
             if days is None or day in days]
    if not paths:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*paths)


def replace_days(rows: DataFrame, time_col: str, table_dir: str, days: set[date] | None = None) -> None:
    """Let ``rows`` take the place of what the table holds for ``days`` (all, unless named).

    A row belongs to the UTC day of ``time_col``. A day that gets no row is empty afterwards.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex[:12]
    dated = clustered_by_date(rows.withColumn("day", utc_date(time_col)), "day")
    dated.write.partitionBy("day").parquet(f"{table_dir}/rows/{run}")
    written = [c[len("day="):] for c in list_children(spark, f"{table_dir}/rows/{run}") if c.startswith("day=")]
    kept = {} if days is None else {d: r for d, r in _day_index(spark, table_dir).items() if d not in days}
    index = kept | {date.fromisoformat(day): run for day in written}
    write_new_version(spark.createDataFrame(list(index.items()), DAY_INDEX).coalesce(1), f"{table_dir}/days")


# ---------------------------------------------------------------- collected tables


def run_folder(table_dir: str) -> str:
    """A new folder for what one run adds to an append-only table."""
    return f"{table_dir}/run={uuid.uuid4().hex[:12]}"


def read_runs(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """What all runs have added to an append-only table (empty when absent)."""
    if not path_exists(spark, table_dir):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(table_dir).select(*schema.names)


def on_dates(table: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of a table partitioned by snapshot date whose date is among ``dates``.

    The distinct dates, one value per calendar day, become a filter on the
    partition column, so files of other days are not read.
    """
    days = [r[0] for r in dates.select(SNAPSHOT_DATE).distinct().collect()]
    return table.where(F.col(SNAPSHOT_DATE).isin(days))


def readings_dir(root: str) -> str:
    return f"{root.rstrip('/')}/raw_station_status"


def read_reading_copies(spark: SparkSession, root: str) -> DataFrame:
    """All stored copies of readings with their arrival and ``snapshot_date``."""
    dated = StructType(schemas.READING_COPIES.fields + [StructField(SNAPSHOT_DATE, DateType())])
    return read_runs(spark, readings_dir(root), dated)


def first_copies(copies: DataFrame) -> DataFrame:
    """One reading per key: the copy that arrived first.

    A copy without arrival was there before any file and sorts first.
    """
    return conform(first_arrival(copies, schemas.FILE_ARRIVAL, schemas.READING_VALUE_COLUMNS), schemas.READINGS)


def days_of_several_runs(copies: DataFrame) -> list[str]:
    """Snapshot dates into which more than one run has written, seen from the names of the files."""
    folders = {tuple(path.rsplit("/", 3)[1:3]) for path in copies.inputFiles()}
    runs = Counter(day.removeprefix(f"{SNAPSHOT_DATE}=") for _, day in folders)
    return sorted(day for day, n in runs.items() if n > 1)


def one_copy_each(copies: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Readings, one per key, from copies of which each run holds a key once.

    So ``compare``, which picks the copy that counts, only gets the days that
    several runs have written; all other days are read as they lie, without a shuffle.
    """
    day = F.coalesce(F.col(SNAPSHOT_DATE).cast("string"), F.lit(NO_DATE))
    compared = day.isin(days_of_several_runs(copies))
    return conform(copies.where(~compared), schemas.READINGS).unionByName(compare(copies.where(compared)))


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """The stored readings under a warehouse root, one per key (empty when absent)."""
    return one_copy_each(read_reading_copies(spark, root), first_copies)


def clustered_by_date(df: DataFrame, date_col: str = SNAPSHOT_DATE) -> DataFrame:
    """Cluster rows by date before a date-partitioned write.

    The rebalance hint hashes rows on the date and lets adaptive execution
    split a date that is larger than the advisory partition size over several
    tasks (and merge small ones), so each task writes files for few dates and
    no date lands whole in one task.
    """
    return df.hint("rebalance", date_col)


def append_readings(copies: DataFrame, root: str) -> None:
    """Append copies of readings with their arrival, partitioned by UTC snapshot date.

    ``copies`` holds each key once: readers rely on it.
    """
    out = conform(copies, schemas.READING_COPIES).withColumn(SNAPSHOT_DATE, utc_date("snapshot_ts"))
    clustered_by_date(compact(out)).write.partitionBy(SNAPSHOT_DATE).parquet(run_folder(readings_dir(root)))


# ---------------------------------------------------------------- scratch space


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir``.

    When the session has none (a local test session), a private temporary
    folder is created and registered as the checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="dockpulse-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside the shared folder."""
    return f"{shared_dir(spark)}/dockpulse/{name}-{uuid.uuid4().hex[:12]}"
