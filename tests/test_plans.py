"""Plan checks: no Python in the hot path, no cartesian products, time filters pushed down."""

import os
import re

import pytest

from dockpulse import jobs
from dockpulse.plans import report_job
from dockpulse.functions.timecols import ts_literal

BATCH_QUERIES = [
    "stored_readings", "status_states", "station_dimension", "in_scope_readings",
    "station_hour_rates", "station_hour_named", "reading_neighbours", "episode_markers",
    "outage_episodes", "collection_coverage", "collection_bursts", "oversampling_factor",
    "top_outage_stations", "rebalancing_priorities", "rebalancing_plan", "episode_duration_stats",
    "hourly_outage_profile", "peak_hours", "network_rates", "rate_by_basis", "published_states",
    "reporting_diagnostics", "scope_summary", "orphan_readings", "namesake_stations",
    "duplicate_key_conflicts", "snapshot_landing_profile", "episode_hour_reconciliation",
    "quality_report", "parse_status_payloads", "parse_information_payloads", "rejected_payloads",
    "append_status_rows", "approx_episode_duration_median", "approx_published_states",
    "approx_station_hour_states", "exploration_reports", "collection_gaps",
    "station_capacity_drift", "recurring_outage_hours", "outage_forecast",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(jobs.namesake_stations(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<station_id:string,name:string>" in text


@pytest.mark.parametrize("name", ["collection_coverage", "coverage_rate", "collection_bursts", "collection_gaps",
                                  "source_freshness"])
def test_collection_reports_key_no_readings(spark, data_dir, name):
    assert not re.search(r"hashpartitioning\(snapshot_ts#\d+, station_id#", plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))))


def test_episodes_since_a_start_read_nothing_older_than_one_gap(spark, data_dir):
    m = jobs.model(spark, os.path.join(data_dir, "sf0.001"), "2026-03-03 12:00:00")
    readings = m._in_scope_since(ts_literal("2026-03-03 11:45:00"))
    assert "GreaterThanOrEqual(snapshot_ts" in plan(readings)


def test_exploration_reports_equal_those_over_all_history(spark, data_dir):
    folder, start = os.path.join(data_dir, "sf0.001"), jobs.DEFAULT_START
    m = jobs.model(spark, folder)
    whole = report_job.exploration_reports(m.keyed, m.states, m.hourly, m.dim, m.episodes, start)
    got = {tuple(r) for r in jobs.exploration_reports(spark, folder).collect()}
    assert {r[0] for r in got} == set(report_job.REPORTS)
    assert got == {tuple(r) for r in whole.collect()}
