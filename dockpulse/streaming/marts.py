"""Marts kept current while landed station rows arrive as a stream.

The landed rows are appended to a log (partitioned by snapshot date, one copy
of each ``(batch_id, pos)``). No watermark is used, so no late row is dropped.
Each row is marked if it is the first copy of its reading in its run. So the first
build of a fact reads the readings from the log without shuffling them again.

Each micro-batch first notes which stations changed on which dates. That covers
the new rows and, for a station that became active or stopped being so, its
whole past. The notes stay pending until the fact is written, so an attempt that
fails half-way loses nothing: the next one takes up all that is pending.

The hourly fact replaces the noted dates. The episode fact windows each changed
station anew, from the episode that reaches its first changed date on; a
per-(station, day) summary keeps the running count of episode starts, so numbers
stay those of a rebuild over all history. Only days on which an episode comes or
goes are written again.

A copy of a stored key may land that arrived before the stored one and takes its
place. This can lower what is known of the station's activity, which is then
counted anew from all its rows. Only the first batch reads all history.

The freshness of the source is a plain streaming aggregate: the running
maximum of ``snapshot_ts``, kept in the query's state, which a late file with
old snapshots can never lower.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dockpulse.functions.timecols import MICROS_PER_DAY, MICROS_PER_MINUTE, time_bucket, utc_date
from dockpulse.operators import alerts, episodes, marts, quality, staging
from dockpulse.sources import schemas
from dockpulse.sources.tables import (
    SNAPSHOT_DATE,
    conform,
    has_days,
    list_children,
    on_dates,
    one_copy_each,
    path_exists,
    read_days,
    read_runs,
    read_versioned,
    replace_days,
    run_folder,
    touch,
    write_new_version,
)

HOURLY = "fct_station_hour"
EPISODES = "fct_outage_episode"
ALERTS = "outage_alerts"
COPY_KEY = [SNAPSHOT_DATE, "batch_id", "pos"]


LOG = StructType(schemas.LANDED_READINGS.fields
                 + [StructField("is_first", BooleanType()), StructField(SNAPSHOT_DATE, DateType())])


def landed_rows_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed station rows (the ``status_rows`` layout) as a file stream over ``path``."""
    reader = spark.readStream.schema(schemas.LANDED_READINGS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def log_dir(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/landed_rows"


def mart_dir(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/marts/{name}"


def read_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """All landed rows with their ``snapshot_date``, on which filters prune files."""
    return read_runs(spark, log_dir(warehouse), LOG)


def logged_readings(spark: SparkSession, warehouse: str) -> DataFrame:
    """The keyed readings that all landed rows give."""
    return one_copy_each(read_log(spark, warehouse).where("is_first"), staging.stored_readings)


def changes_dir(warehouse: str, mart: str) -> str:
    return f"{warehouse.rstrip('/')}/_changes/{mart}"


def refreshed_dir(warehouse: str, mart: str) -> str:
    return f"{warehouse.rstrip('/')}/_refreshed/{mart}"


def pending(spark: SparkSession, folder: str, warehouse: str, mart: str) -> list[str]:
    """Complete subfolders of ``folder`` that no finished refresh of ``mart`` has taken in."""
    done = set(list_children(spark, refreshed_dir(warehouse, mart)))
    waiting = [f"{folder}/{name}" for name in list_children(spark, folder) if name not in done]
    return [path for path in waiting if path_exists(spark, f"{path}/_SUCCESS")]


def append_landed(batch: DataFrame, warehouse: str) -> None:
    """Append the batch's rows that the log does not hold yet (a replay adds nothing).

    They form a folder of the log, which stays pending for each mart until a
    refresh has taken it in. One shuffle by ranges of date and station brings
    copies together, gives each date few files and splits a large one. One sort
    by reading and arrival then shows both repeated rows and first copies.
    """
    spark = batch.sparkSession
    rows = conform(batch, schemas.LANDED_READINGS).withColumn(SNAPSHOT_DATE, utc_date("snapshot_ts"))
    if path_exists(spark, log_dir(warehouse)):
        logged = on_dates(read_log(spark, warehouse), rows).select(*COPY_KEY)
        known = logged.join(rows.select(*COPY_KEY), COPY_KEY, "left_semi")
        rows = rows.join(known, COPY_KEY, "left_anti")
    copies = Window.partitionBy(SNAPSHOT_DATE, "station_id", "snapshot_ts").orderBy(*staging.ARRIVAL_ORDER)
    repeated = [F.lag(c).over(copies).eqNullSafe(F.col(c)) for c in ("batch_id", "pos")]
    (staging.compact(rows).repartitionByRange(SNAPSHOT_DATE, "station_id")
     .withColumns({"is_first": F.row_number().over(copies) == 1, "_repeated": repeated[0] & repeated[1]})
     .where(~F.col("_repeated")).drop("_repeated")
     .write.partitionBy(SNAPSHOT_DATE).parquet(run_folder(log_dir(warehouse))))


ACTIVITY = StructType([
    StructField("station_id", StringType()),
    StructField("max_bikes", IntegerType()),
    StructField("max_docks", IntegerType()),
])
CHANGES = StructType([StructField("station_id", StringType()), StructField(SNAPSHOT_DATE, DateType())])
STATION_HOUR = StructType([
    StructField("station_id", StringType()),
    StructField("hour_ts", TimestampType()),
    StructField("n_readings", LongType()),
    StructField("n_published_states", LongType()),
    StructField("avg_bikes", DoubleType()),
    StructField("avg_docks", DoubleType()),
    StructField("n_empty", LongType()),
    StructField("n_full", LongType()),
    StructField("n_outage", LongType()),
    StructField("empty_pct", DoubleType()),
    StructField("full_pct", DoubleType()),
    StructField("outage_pct", DoubleType()),
])


def activity_dir(warehouse: str, mart: str) -> str:
    return f"{warehouse.rstrip('/')}/station_activity/{mart}"


def _in_use(activity: DataFrame) -> DataFrame:
    return activity.where((F.col("max_bikes") > 0) & (F.col("max_docks") > 0)).select("station_id")


def _scope(spark: SparkSession, warehouse: str, mart: str, stations: DataFrame) -> DataFrame:
    """The known stations that are active, as far as the facts need the station dimension."""
    active = _in_use(read_versioned(spark, activity_dir(warehouse, mart), ACTIVITY))
    return stations.join(active, "station_id", "left_semi").select("station_id", F.lit(True).alias("is_active"))


def _hourly_for(states: DataFrame, dim: DataFrame) -> DataFrame:
    return conform(marts.station_hour_rates(marts.in_scope_readings(states, dim)), STATION_HOUR)


def _all_states(spark: SparkSession, warehouse: str, mart: str) -> DataFrame:
    """All classified readings, after writing the activity of every station."""
    states = staging.status_states(logged_readings(spark, warehouse))
    write_new_version(conform(marts.station_activity(states), ACTIVITY), activity_dir(warehouse, mart))
    return states


def _full_hourly(spark: SparkSession, warehouse: str, stations: DataFrame) -> None:
    states = _all_states(spark, warehouse, HOURLY)
    hourly = _hourly_for(states, _scope(spark, warehouse, HOURLY, stations))
    replace_days(hourly, "hour_ts", mart_dir(warehouse, HOURLY))


def note_changes(spark: SparkSession, warehouse: str, mart: str, new: DataFrame) -> DataFrame:
    """Stations and dates whose facts the pending rows ``new`` change.

    The changes are written before the activity is, and those of failed
    attempts are returned too, so no change of activity is ever forgotten.
    """
    key = ["snapshot_ts", "station_id"]
    arrival = F.struct("landed_at", "batch_id", "pos")
    touched = on_dates(read_log(spark, warehouse), new)
    before = touched.join(new.select(*COPY_KEY), COPY_KEY, "left_anti")
    first_before = before.groupBy(*key).agg(F.min(arrival).alias("_first"))
    first_new = new.groupBy(*key).agg(F.min(arrival).alias("_new"))
    matched = first_new.join(first_before, key, "left")
    # New keys only add to the activity: merge their installed readings in.
    added = new.join(matched.where(F.col("_first").isNull()).select(*key), key, "left_semi")
    old = read_versioned(spark, activity_dir(warehouse, mart), ACTIVITY)
    activity = (old.unionByName(_activity_of(added)).groupBy("station_id")
                .agg(F.max("max_bikes").alias("max_bikes"), F.max("max_docks").alias("max_docks")))
    replaced = matched.where(F.col("_new") < F.col("_first")).select("station_id").distinct()
    if not replaced.isEmpty():
        past = read_log(spark, warehouse).join(replaced, "station_id", "left_semi")
        activity = activity.join(replaced, "station_id", "left_anti").unionByName(_activity_of(past))
    write_new_version(activity, f"{activity_dir(warehouse, mart)}/next")
    activity = read_versioned(spark, f"{activity_dir(warehouse, mart)}/next", ACTIVITY)
    now, then = _in_use(activity), _in_use(old)
    turned = now.join(then, "station_id", "left_anti").unionByName(then.join(now, "station_id", "left_anti"))
    changes = new.select(*CHANGES.names)
    if not turned.isEmpty():
        past = read_log(spark, warehouse).join(turned, "station_id", "left_semi")
        changes = changes.unionByName(past.select(*CHANGES.names))
    folder = changes_dir(warehouse, mart)
    changes.distinct().write.parquet(f"{folder}/{uuid.uuid4().hex[:12]}")
    write_new_version(activity, activity_dir(warehouse, mart))
    return spark.read.schema(CHANGES).parquet(*pending(spark, folder, warehouse, mart)).distinct()


def _activity_of(rows: DataFrame) -> DataFrame:
    return conform(marts.station_activity(staging.status_states(staging.stored_readings(rows))), ACTIVITY)


def refresh_hourly(spark: SparkSession, warehouse: str, stations: DataFrame, new: DataFrame) -> None:
    """Bring the hourly fact up to date after ``new`` rows joined the log."""
    if not has_days(spark, mart_dir(warehouse, HOURLY)):
        _full_hourly(spark, warehouse, stations)
        return
    changes = note_changes(spark, warehouse, HOURLY, new)
    days = {r[0] for r in changes.select(SNAPSHOT_DATE).distinct().collect()}
    states = staging.status_states(staging.stored_readings(on_dates(read_log(spark, warehouse), changes)))
    hourly = _hourly_for(states, _scope(spark, warehouse, HOURLY, stations))
    replace_days(hourly, "hour_ts", mart_dir(warehouse, HOURLY), days)


# ---------------------------------------------------------------- episodes

SUMMARY = StructType([
    StructField("station_id", StringType()),
    StructField("_bucket", LongType()),
    StructField("_first_ts", TimestampType()),
    StructField("_first_state", IntegerType()),
    StructField("_last_ts", TimestampType()),
    StructField("_last_state", IntegerType()),
    StructField("_inner_starts", LongType()),
])
EPISODE = StructType([
    StructField("station_id", StringType()),
    StructField("episode_no", LongType()),
    StructField("outage_type", StringType()),
    StructField("start_ts", TimestampType()),
    StructField("end_ts", TimestampType()),
    StructField("n_readings", LongType()),
    StructField("duration_min", DoubleType()),
])


def summary_dir(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/episode_buckets"


def _marks(local: DataFrame, summary: DataFrame) -> DataFrame:
    joined = episodes.assemble(local, episodes.bucket_edges(summary), with_full=True)
    return episodes.with_row_end(joined, with_full=True)


def _local_windows(states: DataFrame, scope: DataFrame) -> DataFrame:
    in_scope = marts.in_scope_readings(states, scope)
    return episodes.local_windows(episodes.bucketed_states(in_scope, with_full=True))


def _full_episodes(spark: SparkSession, warehouse: str, stations: DataFrame) -> None:
    states = _all_states(spark, warehouse, EPISODES)
    local = _local_windows(states, _scope(spark, warehouse, EPISODES, stations))
    replace_days(conform(episodes.bucket_summary(local), SUMMARY), "_first_ts", summary_dir(warehouse))
    summary = read_days(spark, summary_dir(warehouse), SUMMARY)
    fact = episodes.outage_episodes(_marks(local, summary))
    replace_days(conform(fact, EPISODE), "start_ts", mart_dir(warehouse, EPISODES))


def _replace_from_cuts(table_dir: str, time_col: str, cuts: DataFrame, gone: Column, new: DataFrame) -> None:
    """Let the rows ``new`` take the place of those that are ``gone``, a condition on a row and its station's cut.

    Only days on which a row comes or goes are read whole and written again.
    """
    spark, schema = new.sparkSession, new.schema
    staged = f"{table_dir}/new/{uuid.uuid4().hex[:12]}"
    new.write.parquet(staged)
    new = spark.read.schema(schema).parquet(staged)
    going = read_days(spark, table_dir, schema).join(cuts, "station_id").where(gone)
    changed = going.select(utc_date(time_col)).union(new.select(utc_date(time_col))).distinct()
    days = {r[0] for r in changed.collect()}
    held = read_days(spark, table_dir, schema, days).join(cuts, "station_id", "left")
    kept = held.where(~F.coalesce(gone, F.lit(False))).select(*schema.names)
    replace_days(kept.unionByName(new), time_col, table_dir, days)


def station_cuts(changes: DataFrame, old: DataFrame) -> DataFrame:
    """Per changed station: the time from which its episodes are windowed anew.

    That is the start of its first changed date or, if an episode in ``old``
    reaches that date within the gap threshold, the start of that episode.
    Earlier episodes of the station cannot change.
    """
    first = (changes.groupBy("station_id")
             .agg((F.min(F.unix_date(SNAPSHOT_DATE)) * F.lit(MICROS_PER_DAY)).alias("_day_us")))
    gap = F.lit(episodes.MAX_GAP_MIN * MICROS_PER_MINUTE)
    reaching = (old.join(first, "station_id").where(F.unix_micros("end_ts") >= F.col("_day_us") - gap)
                .groupBy("station_id").agg(F.min(F.unix_micros("start_ts")).alias("_start_us")))
    cut = F.timestamp_micros(F.least("_day_us", "_start_us"))  # least() skips NULL
    return (first.join(reaching, "station_id", "left")
            .select("station_id", cut.alias("_cut_ts"), time_bucket(cut, episodes.BUCKET_HOURS).alias("_cut_bucket")))


def refresh_episodes(spark: SparkSession, warehouse: str, stations: DataFrame, new: DataFrame) -> DataFrame | None:
    """Bring the episode fact up to date after ``new`` rows joined the log.

    Returns the cut of each changed station (see :func:`station_cuts`), or None
    when the fact was built for the first time.
    """
    if not has_days(spark, mart_dir(warehouse, EPISODES)):
        _full_episodes(spark, warehouse, stations)
        return None
    changes = note_changes(spark, warehouse, EPISODES, new)
    old = read_days(spark, mart_dir(warehouse, EPISODES), EPISODE)
    path = f"{warehouse.rstrip('/')}/_cuts/{uuid.uuid4().hex[:12]}"
    station_cuts(changes, old).write.parquet(path)
    cuts = spark.read.parquet(path)
    earliest = cuts.agg(F.min(utc_date("_cut_ts"))).first()[0]
    if earliest is None:
        return cuts

    recent = read_log(spark, warehouse).where(F.col(SNAPSHOT_DATE) >= F.lit(earliest))
    rows = (recent.join(cuts, "station_id")
            .where(time_bucket("snapshot_ts", episodes.BUCKET_HOURS) >= F.col("_cut_bucket")))
    states = staging.status_states(staging.stored_readings(rows))
    local = _local_windows(states, _scope(spark, warehouse, EPISODES, stations))
    _replace_from_cuts(summary_dir(warehouse), "_first_ts", cuts, F.col("_bucket") >= F.col("_cut_bucket"),
                       conform(episodes.bucket_summary(local), SUMMARY))
    summary = read_days(spark, summary_dir(warehouse), SUMMARY).join(cuts, "station_id", "left_semi")
    marks = _marks(local, summary).join(cuts, "station_id").where(F.col("snapshot_ts") >= F.col("_cut_ts"))
    _replace_from_cuts(mart_dir(warehouse, EPISODES), "start_ts", cuts, F.col("start_ts") >= F.col("_cut_ts"),
                       conform(episodes.outage_episodes(marks), EPISODE))
    return cuts


# ---------------------------------------------------------------- alerts

ALERT = StructType([
    StructField("station_id", StringType()),
    StructField("start_ts", TimestampType()),
    StructField("end_ts", TimestampType()),
    StructField("alert_ts", TimestampType()),
    StructField("alert_type", StringType()),
    StructField("bikes", IntegerType()),
    StructField("docks", IntegerType()),
])


def refresh_alerts(spark: SparkSession, warehouse: str, cuts: DataFrame | None, min_minutes: int) -> None:
    """Look anew for the alerts of the episodes that a refresh has changed.

    Only the days on which an alert can fall are read from the log, or all when the
    fact was just built for the first time.
    """
    fact = read_days(spark, mart_dir(warehouse, EPISODES), EPISODE)
    if cuts is not None:
        fact = fact.join(cuts, "station_id").where(F.col("start_ts") >= F.col("_cut_ts"))
    due = alerts.alert_windows(fact, min_minutes)
    if cuts is None:
        readings = logged_readings(spark, warehouse)
    else:
        dates = due.withColumn(SNAPSHOT_DATE, utc_date("window_ts"))
        readings = staging.stored_readings(on_dates(read_log(spark, warehouse), dates))
    states = staging.status_states(readings).where("is_operating")
    found = conform(alerts.first_due_readings(due, states), ALERT)
    if cuts is None:
        replace_days(found, "start_ts", mart_dir(warehouse, ALERTS))
    else:
        _replace_from_cuts(mart_dir(warehouse, ALERTS), "start_ts", cuts, F.col("start_ts") >= F.col("_cut_ts"), found)


def stream_outage_alerts(spark: SparkSession, rows_path: str, stations: DataFrame, warehouse: str, checkpoint: str,
                         min_minutes: int = alerts.MIN_MINUTES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the outage alerts current over the landed-row stream, and the episode fact with them.

    An alert follows its episode: late rows may move, merge or cancel it.
    """
    def refresh(session: SparkSession, folder: str, known: DataFrame, new: DataFrame) -> None:
        refresh_alerts(session, folder, refresh_episodes(session, folder, known, new), min_minutes)

    _stream_refresh(spark, rows_path, stations, warehouse, checkpoint, EPISODES, refresh, max_files_per_trigger)
    latest = (read_days(spark, summary_dir(warehouse), SUMMARY)
              .groupBy("station_id").agg(F.max("_last_ts").alias("latest_ts")))
    return alerts.with_ongoing(read_days(spark, mart_dir(warehouse, ALERTS), ALERT), latest)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .outputMode(output_mode).foreachBatch(handler)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_mart(spark: SparkSession, rows_path: str, stations: DataFrame, warehouse: str,
                checkpoint: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep mart ``name`` (hourly or episode fact) current over the landed-row stream."""
    refresh = {HOURLY: refresh_hourly, EPISODES: refresh_episodes}[name]
    _stream_refresh(spark, rows_path, stations, warehouse, checkpoint, name, refresh, max_files_per_trigger)
    return read_mart(spark, warehouse, name)


def _stream_refresh(spark: SparkSession, rows_path: str, stations: DataFrame, warehouse: str, checkpoint: str,
                    name: str, refresh, max_files_per_trigger: int | None) -> None:
    """Log each micro-batch, refresh with all rows pending for mart ``name``, then note them as taken in."""

    def handler(batch: DataFrame, _epoch: int) -> None:
        session = batch.sparkSession
        append_landed(batch, warehouse)
        batches = pending(session, log_dir(warehouse), warehouse, name)
        new = session.read.schema(LOG).option("basePath", log_dir(warehouse)).parquet(*batches).select(*LOG.names)
        refresh(session, warehouse, stations, new)
        for path in batches + pending(session, changes_dir(warehouse, name), warehouse, name):
            touch(session, f"{refreshed_dir(warehouse, name)}/{path.rsplit('/', 1)[1]}")

    _run(landed_rows_stream(spark, rows_path, max_files_per_trigger), handler, checkpoint)


def read_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_days(spark, mart_dir(warehouse, name), {HOURLY: STATION_HOUR, EPISODES: EPISODE}[name])


def stream_source_freshness(spark: SparkSession, rows_path: str, warehouse: str, checkpoint: str,
                            as_of=None) -> DataFrame:
    """Freshness of the readings source from the running maximum of ``snapshot_ts``."""
    state = f"{warehouse.rstrip('/')}/freshness_state"
    newest = landed_rows_stream(spark, rows_path).agg(F.max("snapshot_ts").alias("snapshot_ts"))

    def handler(batch: DataFrame, _epoch: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(state)

    _run(newest, handler, checkpoint, output_mode="complete")
    if not path_exists(spark, state):
        latest = spark.createDataFrame([], "snapshot_ts timestamp")
    else:
        latest = spark.read.parquet(state)
    return quality.source_freshness(latest, "snapshot_ts", as_of)
