"""Every job of the station model as a function of a session and a folder of input tables.

Each returns a DataFrame. Jobs whose result needs a table several times write it once
into a fresh folder under the session's shared checkpoint folder when they are called.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse import DEFAULT_START
from dockpulse.functions.timecols import plus_minutes, ts_literal
from dockpulse.operators import (alerts, approx, changes, diagnostics, episodes, forecast, marts, quality, reports,
                                 rounds, staging, station_types as types, survival, traffic, transfers)
from dockpulse.plans import build, ingest, report_job
from dockpulse.sources import feed
from dockpulse.sources.tables import new_run_dir, read_input, read_readings, table_path
from dockpulse.streaming import collect, marts as stream_marts


@dataclass
class Model:
    """The staging views and marts over one folder of tables, built lazily.

    With ``start``, in-scope readings and the hourly fact only cover readings from
    then on; episodes are those that begin from then on, numbered from there. The
    dimension always counts the whole past.
    """

    spark: SparkSession
    root: str
    start: object = None

    @cached_property
    def status_rows(self) -> DataFrame:
        return read_input(self.spark, self.root, "status_rows")

    @cached_property
    def station_info(self) -> DataFrame:
        return read_input(self.spark, self.root, "station_info")

    @cached_property
    def status_payloads(self) -> DataFrame:
        return read_input(self.spark, self.root, "status_payloads")

    @cached_property
    def info_payloads(self) -> DataFrame:
        return read_input(self.spark, self.root, "info_payloads")

    @cached_property
    def readings(self) -> DataFrame:
        return staging.stored_readings(self.status_rows)

    @cached_property
    def run_dir(self) -> str:
        return new_run_dir(self.spark, "model")

    @cached_property
    def keyed(self) -> DataFrame:
        """The keyed readings, written once and read back.

        Every mart reads them at least twice (station activity, then the gated
        facts); writing them once spares a de-duplicating shuffle per read.
        """
        return self._written("raw_station_status", self.readings)

    @cached_property
    def states(self) -> DataFrame:
        return staging.status_states(self.keyed)

    @cached_property
    def states_once(self) -> DataFrame:
        """Classified readings straight from the landed rows, for queries that read them once.

        Nothing is written, and a filter on ``snapshot_ts`` reaches the scan.
        """
        return staging.status_states(self.readings)

    @cached_property
    def stations(self) -> DataFrame:
        return staging.station_staging(self.station_info)

    @cached_property
    def activity(self) -> DataFrame:
        return marts.station_activity(self.states)

    @cached_property
    def dim(self) -> DataFrame:
        """The station dimension, written once and read back for every use."""
        return self._written("dim_station", marts.station_dimension(self.stations, self.activity))

    @cached_property
    def in_scope(self) -> DataFrame:
        if self.start is None:
            return marts.in_scope_readings(self.states, self.dim)
        return self._in_scope_since(self.start)

    def _in_scope_since(self, start) -> DataFrame:
        return marts.in_scope_readings(reports.since(self.states, "snapshot_ts", start), self.dim)

    def _written(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.run_dir}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def hourly(self) -> DataFrame:
        """The hourly fact, written once: checks and reports read it several times."""
        return self._written("fct_station_hour", marts.station_hour_rates(self.in_scope))

    @cached_property
    def episodes(self) -> DataFrame:
        """The episode fact, written once for the same reason.

        Whether a reading begins an episode depends on the readings up to one gap
        before it, so with a start time nothing older than that is windowed.
        """
        if self.start is None:
            return self._written("fct_outage_episode", episodes.episodes_from_readings(self.in_scope))
        found = reports.since(episodes.episodes_from_readings(self.in_scope_with_run_up), "start_ts", self.start)
        return self._written("fct_outage_episode", found)

    @cached_property
    def in_scope_with_run_up(self) -> DataFrame:
        """In-scope readings from one episode gap before the start time."""
        return self._in_scope_since(plus_minutes(ts_literal(self.start), -episodes.MAX_GAP_MIN))

    def logical_tables(self) -> dict[str, DataFrame]:
        """The model's tables under the names its data checks use."""
        return {
            quality.RAW_STATUS: self.keyed,
            quality.RAW_INFORMATION: self.station_info,
            quality.STATUS: self.states,
            quality.STATION: self.stations,
            quality.DIM: self.dim,
            quality.HOURLY: self.hourly,
            quality.EPISODES: self.episodes,
        }


def model(spark: SparkSession, root: str, start=None) -> Model:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Model(spark, root, start)


# ---------------------------------------------------------------- keyed tables and staging


def stored_readings(spark, root):
    return model(spark, root).readings


def status_states(spark, root):
    return model(spark, root).states_once


def station_staging(spark, root):
    return model(spark, root).stations


def station_activity(spark, root):
    return marts.station_activity(model(spark, root).states_once)


def station_dimension(spark, root):
    return model(spark, root).dim


def in_scope_readings(spark, root):
    return model(spark, root).in_scope


def station_hour_rates(spark, root):
    return model(spark, root).hourly


def station_hour_named(spark, root):
    m = model(spark, root)
    return marts.station_hour_named(m.hourly, m.dim)


def reading_neighbours(spark, root):
    return episodes.reading_neighbours(model(spark, root).in_scope)


def episode_markers(spark, root):
    return episodes.episode_markers(model(spark, root).in_scope)


def outage_episodes(spark, root):
    return model(spark, root).episodes


# ---------------------------------------------------------------- reports


# Which snapshots were collected, and when the last one was, shows in the landed rows as
# they are: every one of them leaves a reading. So nothing is keyed for these reports.


def collection_coverage(spark, root, start=DEFAULT_START):
    return reports.collection_coverage(model(spark, root).status_rows, start)


def coverage_rate(spark, root, start=DEFAULT_START):
    return reports.coverage_rate(reports.collection_coverage(model(spark, root).status_rows, start))


def collection_bursts(spark, root, start=DEFAULT_START):
    return reports.collection_bursts(model(spark, root).status_rows, start)


def oversampling_factor(spark, root, start=DEFAULT_START):
    return reports.oversampling_factor(model(spark, root).states_once, start)


def top_outage_stations(spark, root, start=DEFAULT_START, min_hours=reports.MIN_HOURS,
                        k=reports.TOP_K):
    m = model(spark, root, start)
    return reports.top_outage_stations(m.hourly, m.dim, start, min_hours, k)


def rebalancing_priorities(spark, root, start=DEFAULT_START):
    return reports.rebalancing_priorities(top_outage_stations(spark, root, start))


def episode_duration_stats(spark, root, start=DEFAULT_START):
    return reports.episode_duration_stats(model(spark, root, start).episodes, start)


def hourly_outage_profile(spark, root, start=DEFAULT_START):
    return reports.hourly_outage_profile(model(spark, root, start).hourly, start)


def peak_hours(spark, root, start=DEFAULT_START):
    return reports.peak_hours(reports.hourly_outage_profile(model(spark, root, start).hourly, start))


def rebalancing_plan(spark, root, start=DEFAULT_START):
    m = model(spark, root, start)
    priorities = reports.rebalancing_priorities(reports.top_outage_stations(m.hourly, m.dim, start))
    peaks = reports.peak_hours(reports.hourly_outage_profile(m.hourly, start))
    return reports.rebalancing_plan(priorities, m.hourly, m.dim, peaks, start)


def network_rates(spark, root, start=DEFAULT_START):
    return reports.network_rates(model(spark, root, start).in_scope, start)


def rate_by_basis(spark, root, start=DEFAULT_START):
    return reports.rate_by_basis(model(spark, root, start).in_scope, start)


def published_states(spark, root, start=DEFAULT_START):
    return reports.published_states(model(spark, root, start).in_scope, start)


def reporting_diagnostics(spark, root, start=DEFAULT_START):
    return reports.reporting_diagnostics(model(spark, root).states_once, start)


def scope_summary(spark, root, start=DEFAULT_START):
    m = model(spark, root, start)
    return reports.scope_summary(m.dim, m.keyed, m.hourly, m.episodes, start)


# ---------------------------------------------------------------- diagnostics


def orphan_readings(spark, root):
    m = model(spark, root)
    return diagnostics.orphan_readings(m.readings, m.station_info)


def namesake_stations(spark, root):
    return diagnostics.namesake_stations(model(spark, root).stations)


def duplicate_key_conflicts(spark, root):
    return diagnostics.duplicate_key_conflicts(model(spark, root).status_rows)


def snapshot_landing_profile(spark, root):
    return diagnostics.snapshot_landing_profile(model(spark, root).status_rows)


def episode_hour_reconciliation(spark, root):
    m = model(spark, root)
    return diagnostics.episode_hour_reconciliation(m.hourly, m.episodes)


# ---------------------------------------------------------------- data checks


def quality_report(spark, root):
    return quality.quality_report(model(spark, root).logical_tables())


def check_not_null(spark, root):
    return quality.dimension_missing_names(model(spark, root).dim)


def check_unique(spark, root):
    return quality.duplicate_station_ids(model(spark, root).logical_tables())


def check_unique_station_hour(spark, root):
    return quality.duplicate_station_hours(model(spark, root).hourly)


def check_value_ranges(spark, root):
    return quality.value_range_violations(model(spark, root).logical_tables())


def check_outage_type_values(spark, root):
    return quality.outage_type_violations(model(spark, root).episodes)


def check_station_relationship(spark, root):
    m = model(spark, root)
    return quality.unknown_hour_stations(m.hourly, m.dim)


def source_freshness(spark, root, as_of=None):
    return quality.source_freshness(model(spark, root).status_rows, "snapshot_ts", as_of)


# ---------------------------------------------------------------- feed files


def parse_status_payloads(spark, root):
    return feed.parse_status_payloads(model(spark, root).status_payloads)


def parse_information_payloads(spark, root):
    return feed.parse_information_payloads(model(spark, root).info_payloads)


def rejected_payloads(spark, root):
    m = model(spark, root)
    return feed.rejected_payloads(m.status_payloads, m.info_payloads)


def append_status_rows(spark, root):
    """New readings the landed status files add to the stored ones (nothing is written)."""
    m = model(spark, root)
    entries = feed.status_entries(feed.classify_status_files(m.status_payloads))
    return ingest.append_status_rows(m.readings, entries)


def _status_run(spark, root, name: str) -> str:
    m = model(spark, root)
    warehouse = new_run_dir(spark, name)
    ingest.seed_tables(warehouse, readings=m.readings)
    ingest.ingest_status_files(m.status_payloads, warehouse)
    return warehouse


def ingest_status_files(spark, root):
    """The stored readings after ingesting the landed status files on top of ``status_rows``."""
    return read_readings(spark, _status_run(spark, root, "ingest_status_files"))


def ingest_receipt(spark, root):
    return ingest.read_receipts(spark, _status_run(spark, root, "ingest_receipt"))


def ingest_information_files(spark, root):
    """The station table after upserting the landed information files into ``station_info``."""
    m = model(spark, root)
    warehouse = new_run_dir(spark, "ingest_information_files")
    ingest.seed_tables(warehouse, stations=m.station_info)
    ingest.ingest_information_files(m.info_payloads, warehouse)
    return ingest.read_stations(spark, warehouse)


# ---------------------------------------------------------------- model build


def build_marts(spark, root, skip_failed_dependants=False):
    """Full rebuild of the marts from ``status_rows`` and ``station_info``; row counts written.

    With ``skip_failed_dependants``, a failed check skips the tables that depend on
    the one it looks at, and only those that were built are returned.
    """
    m = model(spark, root)
    done = build.build_marts(m.keyed, m.station_info, new_run_dir(spark, "build_marts"),
                             skip_failed_dependants=skip_failed_dependants)
    return done.counts(spark)


def landing_to_marts(spark, root, as_of=None):
    """Ingest both landed feeds, rebuild the marts from the result, return the checks."""
    m = model(spark, root)
    warehouse = new_run_dir(spark, "landing_to_marts")
    ingest.seed_tables(warehouse, readings=m.readings, stations=m.station_info)
    ingest.ingest_status_files(m.status_payloads, warehouse)
    ingest.ingest_information_files(m.info_payloads, warehouse)
    # The build reads the readings several times; their copies are resolved once.
    resolved = f"{warehouse}/build_input"
    read_readings(spark, warehouse).write.parquet(resolved)
    readings = spark.read.parquet(resolved)
    done = build.build_marts(readings, ingest.read_stations(spark, warehouse), warehouse)
    (quality.source_freshness(readings, "snapshot_ts", as_of)
     .write.mode("overwrite").parquet(done.path("source_freshness")))
    return done.table(spark, build.REPORT)


# ---------------------------------------------------------------- streams


def _stream_path(root: str, name: str) -> str:
    """A glob matching exactly the input table ``name``.

    The file stream source watches folders or globs; a table stored as one
    file is neither, so its last character is written as a one-letter class.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def _stream_run(spark, root, name: str, status: bool = True, information: bool = True) -> str:
    m = model(spark, root)
    warehouse = new_run_dir(spark, name)
    ingest.seed_tables(warehouse, readings=m.readings, stations=m.station_info)
    collect.ingest_stream(
        spark,
        _stream_path(root, "status_payloads") if status else None,
        _stream_path(root, "info_payloads") if information else None,
        warehouse, f"{warehouse}/_checkpoints")
    return warehouse


def stream_ingest_feed(spark, root):
    """Readings table after both landed feeds have been streamed through collection."""
    return read_readings(spark, _stream_run(spark, root, "stream_ingest_feed"))


def stream_quarantine_payloads(spark, root):
    return ingest.read_quarantine(spark, _stream_run(spark, root, "stream_quarantine_payloads"))


def stream_ingest_receipts(spark, root):
    warehouse = _stream_run(spark, root, "stream_ingest_receipts", information=False)
    return collect.current_receipts(spark, warehouse)


def _mart_stream(spark, root, name: str, mart: str):
    warehouse = new_run_dir(spark, name)
    return stream_marts.stream_mart(spark, _stream_path(root, "status_rows"),
                                    model(spark, root).station_info, warehouse,
                                    f"{warehouse}/_checkpoints/{mart}", mart)


def stream_station_hour_rates(spark, root):
    return _mart_stream(spark, root, "stream_station_hour_rates", stream_marts.HOURLY)


def stream_outage_episodes(spark, root):
    return _mart_stream(spark, root, "stream_outage_episodes", stream_marts.EPISODES)


def stream_outage_alerts(spark, root, min_minutes=alerts.MIN_MINUTES):
    """Stations that stayed empty or full for ``min_minutes``, kept current while readings land."""
    warehouse = new_run_dir(spark, "stream_outage_alerts")
    return stream_marts.stream_outage_alerts(spark, _stream_path(root, "status_rows"), model(spark, root).station_info,
                                             warehouse, f"{warehouse}/_checkpoints/alerts", min_minutes)


def stream_source_freshness(spark, root, as_of=None):
    model(spark, root)
    warehouse = new_run_dir(spark, "stream_source_freshness")
    return stream_marts.stream_source_freshness(spark, _stream_path(root, "status_rows"), warehouse,
                                                f"{warehouse}/_checkpoints/freshness", as_of)


# ---------------------------------------------------------------- approximate and report job


def approx_episode_duration_median(spark, root, start=DEFAULT_START):
    return approx.approx_episode_duration_median(model(spark, root, start).episodes, start)


def approx_published_states(spark, root, start=DEFAULT_START):
    return approx.approx_published_states(model(spark, root).states_once, start)


def approx_station_hour_states(spark, root):
    return approx.approx_station_hour_states(model(spark, root).in_scope)


def exploration_reports(spark, root, start=DEFAULT_START):
    m = model(spark, root, start)
    return report_job.exploration_reports(m.status_rows, m.states, m.hourly, m.dim, m.episodes, start)


# ---------------------------------------------------------------- added domain queries


def collection_gaps(spark, root, start=DEFAULT_START):
    return diagnostics.collection_gaps(model(spark, root).status_rows, start)


def station_capacity_drift(spark, root, start=DEFAULT_START):
    m = model(spark, root)
    return diagnostics.station_capacity_drift(m.states_once, m.station_info, start)


def recurring_outage_hours(spark, root, start=DEFAULT_START):
    return reports.recurring_outage_hours(model(spark, root, start).hourly, start)


# ---------------------------------------------------------------- rounds and maintenance


def standstill_stations(spark, root, start=DEFAULT_START):
    m = model(spark, root, start)
    return rounds.standstill_stations(m.in_scope, m.dim, start)


def profile_regularity(spark, root, start=DEFAULT_START, time_zone="Europe/Brussels"):
    return rounds.profile_regularity(model(spark, root, start).hourly, start, time_zone)


def station_rebalancing_sheet(spark, root, start=DEFAULT_START, min_share_pct=50):
    m = model(spark, root, start)
    return rounds.station_rebalancing_sheet(m.hourly, m.dim, start, min_share_pct)


def outages_without_alternative(spark, root, start=DEFAULT_START, radius_m=rounds.WALK_M):
    m = model(spark, root, start)
    return rounds.outages_without_alternative(m.in_scope, m.dim, start, radius_m)


def outage_forecast(spark, root, start=DEFAULT_START, cutoff=None):
    """Chance of an outage within two hours for the newest station-hours, learnt from those before ``cutoff``."""
    m = model(spark, root, start)
    hourly = reports.since(m.hourly, "hour_ts", start)
    cutoff = forecast.default_cutoff(hourly) if cutoff is None else cutoff
    healthy = m._written("healthy_hours", forecast.healthy_hours(hourly))
    if cutoff is None:  # too few hours to learn from and to forecast
        return forecast.outage_forecast(healthy.limit(0), healthy.limit(0), start)
    return forecast.outage_forecast(healthy, m._written("learning_hours", forecast.learning_hours(healthy, cutoff)), cutoff)


def reports_from_build(spark, root, start=DEFAULT_START, warehouse=None):
    """The report job over the finished build in ``warehouse``; without one, a build is made first."""
    m = model(spark, root)
    if warehouse is None:
        done = build.build_marts(m.keyed, m.station_info, new_run_dir(spark, "reports_from_build"))
    else:
        done = build.Build(warehouse)
    return report_job.reports_from_build(done, m.keyed, start)


# ---------------------------------------------------------------- traffic, durations, changes


def bike_flows(spark, root, start=DEFAULT_START):
    m = model(spark, root, start)
    counted = staging.status_states(reports.since(m.keyed, "snapshot_ts", start).where("num_bikes_total is not null"))
    return traffic.bike_flows(marts.in_scope_readings(counted, m.dim), start)


def outage_survival(spark, root, start=DEFAULT_START):
    return survival.outage_survival(survival.watched_episodes(model(spark, root, start).in_scope_with_run_up, start))


def station_history(spark, root):
    m = model(spark, root)
    return changes.station_history(m.station_info, feed.information_entries(feed.classify_information_files(m.info_payloads)))


def restated_results(spark, root):
    """What the landed files change in the marts over the tables as they stand, per table and station."""
    before, after = model(spark, root), model(spark, root)
    warehouse = new_run_dir(spark, "restated_results")
    ingest.seed_tables(warehouse, readings=before.readings, stations=before.station_info)
    # The old marts are read from the seeded readings, so they are written before any file joins those.
    before.keyed = read_readings(spark, warehouse)
    known_until = before.keyed.agg(F.unix_micros(F.max("snapshot_ts"))).first()[0]
    old_marts = before.dim, before.hourly, before.episodes
    ingest.ingest_status_files(before.status_payloads, warehouse)
    ingest.ingest_information_files(before.info_payloads, warehouse)
    after.readings, after.station_info = read_readings(spark, warehouse), ingest.read_stations(spark, warehouse)
    new_marts = after.dim, after.hourly, after.episodes
    compared = [changes.restated_rows(name, old, new, known_until)
                for name, old, new in zip(changes.COMPARED, old_marts, new_marts, strict=True)]
    return compared[0].unionAll(compared[1]).unionAll(compared[2])


def transfer_plan(spark, root, start=DEFAULT_START, min_share_pct=50, radius_m=transfers.REACH_M):
    """Van transfers for each hour of day, settled nearest pair first."""
    m = model(spark, root, start)
    sheet = m._written("sheet", rounds.station_rebalancing_sheet(m.hourly, m.dim, start, min_share_pct))
    return transfers.transfer_plan(transfers.transfer_pairs(sheet, m.dim, radius_m), f"{m.run_dir}/transfers")


def station_types(spark, root, start=DEFAULT_START, k=types.TYPES, profiles_path=None):
    """Each station's type; the daily profile of every type is written to ``profiles_path``, by default in the run's folder."""
    m = model(spark, root, start)
    typed = m._written("station_types", types.station_types(m._written("profiles", types.fill_profiles(m.hourly, start)), k))
    types.type_profiles(typed).write.parquet(profiles_path or f"{m.run_dir}/station_type_profiles")
    return typed.select("station_id", "station_type")
