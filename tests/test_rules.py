"""Hand-derived results of the model and report rules on made-up stations A-F."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

import fixtures
from dockpulse import jobs
from dockpulse.operators import quality, reports
from fixtures import at

START = "2024-01-01 08:00:00"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return fixtures.write_tables(spark, tmp_path_factory.mktemp("rules"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dimension(spark, root):
    got = rows(jobs.station_dimension(spark, root), "station_id", "n_readings", "max_bikes",
               "max_docks", "is_active")
    assert got == [("A", 11, 10, 10, True), ("B", 2, 4, 6, True), ("C", 1, 0, 20, False),
                   ("D", 0, 0, 0, False), ("F", 1, 10, 0, False)]


def test_names_are_stripped_of_spaces_only(spark, root):
    names = dict(rows(jobs.station_staging(spark, root), "station_id", "station_name"))
    assert names["A"] == "Alpha"


def test_hourly_fact(spark, root):
    got = rows(jobs.station_hour_rates(spark, root), "station_id", "hour_ts", "n_readings",
               "n_published_states", "avg_bikes", "avg_docks", "n_empty", "n_full", "n_outage",
               "empty_pct", "full_pct", "outage_pct")
    assert got == [
        ("A", fixtures.at(8, 0), 7, 4, 4.0, 6.0, 3, 2, 5, 42.86, 28.57, 71.43),
        ("A", fixtures.at(9, 0), 1, 1, 0.0, 10.0, 1, 0, 1, 100.0, 0.0, 100.0),
        ("B", fixtures.at(8, 0), 2, 1, 4.0, 6.0, 0, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_episodes(spark, root):
    got = rows(jobs.outage_episodes(spark, root), "station_id", "episode_no", "outage_type",
               "start_ts", "end_ts", "n_readings", "duration_min")
    assert got == [
        ("A", 1, "empty", fixtures.at(8, 5), fixtures.at(8, 25), 2, 20.0),
        ("A", 2, "full", fixtures.at(8, 30), fixtures.at(8, 35), 1, 5.0),
        ("A", 3, "full", fixtures.at(8, 45, 3), fixtures.at(9, 5), 3, 20.0),
    ]


def test_coverage_and_oversampling(spark, root):
    cov = jobs.collection_coverage(spark, root, START).collect()[0]
    assert (cov.n_snapshots, cov.first_ts, cov.last_ts, cov.n_expected) == (
        11, fixtures.at(8, 0), fixtures.at(9, 10), 14)
    assert jobs.coverage_rate(spark, root, START).collect()[0].coverage_pct == 78.6
    over = jobs.oversampling_factor(spark, root, START).collect()[0]
    assert (over.n_readings, over.n_published_states, over.factor) == (13, 10, 1.3)


def test_durations(spark, root):
    got = rows(jobs.episode_duration_stats(spark, root, START), "outage_type", "n_episodes",
               "mean_min", "median_min", "max_min")
    assert got == [("empty", 1, 20.0, 20.0, 20.0), ("full", 2, 12.5, 12.5, 20.0)]
    later = rows(jobs.episode_duration_stats(spark, root, "2024-01-01 08:10:00"), "outage_type")
    assert later == [("full",)]


def test_profile_rounds_exact_ties_up(spark, root):
    got = rows(jobs.hourly_outage_profile(spark, root, START), "hour_of_day", "n_hours",
               "empty_pct", "full_pct")
    assert got == [(8, 1, 21.43, 14.29), (9, 1, 100.0, 0.0)]


def test_ranking(spark, root):
    assert jobs.top_outage_stations(spark, root, START).collect() == []
    got = rows(jobs.top_outage_stations(spark, root, START, min_hours=1), "station_name",
               "n_hours", "outage_pct", "empty_pct", "full_pct")
    assert got == [("Alpha", 2, 85.7, 71.4, 14.3), ("Beta", 1, 0.0, 0.0, 0.0)]


def test_ranking_merges_namesakes(spark, tmp_path):
    root = fixtures.write_tables(spark, tmp_path, stations=fixtures.station_info({"B": "Alpha"}))
    got = rows(jobs.top_outage_stations(spark, root, START, min_hours=1), "station_name",
               "n_hours", "outage_pct", "empty_pct", "full_pct")
    assert got == [("Alpha", 3, 57.1, 47.6, 9.5)]


def test_network_rates_and_bases(spark, root):
    net = jobs.network_rates(spark, root, START).collect()[0]
    assert (net.n_readings, net.empty_pct, net.full_pct, net.outage_pct) == (10, 40.0, 20.0, 60.0)
    basis = jobs.rate_by_basis(spark, root, START).collect()[0]
    assert (basis.per_reading_pct, basis.per_state_pct, basis.n_states) == (60.0, 57.143, 7)


@pytest.mark.parametrize("as_of,status", [
    (datetime(2024, 1, 1, 12, 10, 0), "pass"),
    (datetime(2024, 1, 1, 12, 10, 1), "warn"),
    (datetime(2024, 1, 1, 21, 10, 0), "warn"),
    (datetime(2024, 1, 1, 21, 10, 1), "error"),
])
def test_freshness(spark, root, as_of, status):
    assert jobs.source_freshness(spark, root, as_of).collect()[0].status == status


def test_quality_report_passes_on_clean_data(spark, root):
    report = jobs.quality_report(spark, root).collect()
    assert len(report) == 23
    assert all(r.passed for r in report)


def test_quality_checks_fail_on_corrupted_data(spark, tmp_path):
    # Made-up corruption: a NULL name and a repeated station row.
    stations = fixtures.station_info({"C": None}) + [fixtures.station_info()[0]]
    root = fixtures.write_tables(spark, tmp_path, stations=stations)
    failed = {(r.table_name, r.check_name, r.column_name)
              for r in jobs.quality_report(spark, root).collect() if not r.passed}
    assert ("station", "not_null", "station_name") in failed
    assert ("raw_station_information", "unique", "station_id") in failed
    assert ("dim_station", "unique", "station_id") in failed


def test_negative_bikes_fail_the_range_check(spark, tmp_path):
    extra = [("B", fixtures.at(8, 10), -1, 6, (1, 1, 1), fixtures.at(8, 10))]
    root = fixtures.write_tables(spark, tmp_path, rows=fixtures.status_rows(extra))
    got = rows(jobs.check_value_ranges(spark, root), "table_name", "column_name", "value", "n")
    assert got == [("status", "bikes", -1.0, 1)]


def test_episode_readings_add_up_to_hourly_outages(spark, root):
    assert all(r.matches for r in jobs.episode_hour_reconciliation(spark, root).collect())


def test_orphans(spark, root):
    assert rows(jobs.orphan_readings(spark, root), "station_id", "n_readings") == [("E", 1)]


def test_build_can_skip_dependants_of_failed_checks(spark, tmp_path):
    from dockpulse.plans import build
    from dockpulse.sources.tables import read_input
    # Made-up corruption: a station without a name fails the staged not-null check.
    root = fixtures.write_tables(spark, tmp_path / "in", stations=fixtures.station_info({"C": None}))
    readings = jobs.stored_readings(spark, root)
    stations = read_input(spark, root, "station_info")
    done = build.build_marts(readings, stations, str(tmp_path / "skip"), skip_failed_dependants=True)
    assert done.counts(spark).collect() == []
    report = done.table(spark, build.REPORT).collect()
    assert {r.table_name for r in report} == {"raw_station_status", "raw_station_information",
                                             "status", "station"}
    full = build.build_marts(readings, stations, str(tmp_path / "all"))
    assert sorted(r.table_name for r in full.counts(spark).collect()) == [
        "dim_station", "fct_outage_episode", "fct_station_hour"]
    assert len(full.table(spark, build.REPORT).collect()) == 23


def test_states_of_single_readings(spark, root):
    got = {(r.station_id, r.snapshot_ts): r for r in jobs.status_states(spark, root).collect()}
    flags = lambda *key: tuple(got[key][c] for c in ("is_operating", "is_empty", "is_full", "is_outage"))
    assert flags("A", at(8, 0)) == (True, False, False, False)
    assert flags("A", at(8, 5)) == (True, True, False, True)
    assert flags("A", at(8, 30)) == (True, False, True, True)
    assert flags("A", at(8, 55))[0] is False  # not renting
    assert flags("A", at(9, 0)) == (True, True, False, True)  # a missing count is no bike
    assert flags("A", at(9, 5)) == (False, True, True, True)  # neither bikes nor docks
    assert not flags("A", at(9, 10))[0]  # renting unknown
    assert flags("C", at(8, 5))[0] is False  # not installed


def test_activity_counts_installed_readings(spark, root):
    got = {r.station_id: (r.n_readings, r.max_bikes, r.max_docks) for r in jobs.station_activity(spark, root).collect()}
    assert got == {"A": (11, 10, 10), "B": (2, 4, 6), "C": (1, 0, 20), "E": (1, 0, 10), "F": (1, 10, 0)}


def test_single_pass_queries_filter_the_scan(spark, root, capsys):
    jobs.oversampling_factor(spark, root).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(snapshot_ts" in plan and "status_rows.parquet" in plan


def test_no_published_state_is_counted_as_zero(spark, root):
    row = jobs.approx_published_states(spark, root, start="2030-01-01 00:00:00").first()
    assert (row.n_readings, row.approx_states) == (0, 0)


@pytest.mark.parametrize(("column", "value", "name"), [("outage_type", "broken", "accepted"), ("station_id", "ZZ", "relationship")])
def test_corrupted_rows_are_found(spark, column, value, name):
    rows = spark.createDataFrame([("A", "full"), ("A", "full")], "station_id string, outage_type string")
    bad = rows.limit(1).withColumn(column, F.lit(value))
    known = spark.createDataFrame([("A",)], "station_id string")
    table = rows.unionAll(bad)
    found = (quality.check_accepted_values(table, "outage_type", ["empty", "full"]) if name == "accepted"
             else quality.check_relationship(table, "station_id", known, "station_id"))
    assert found.count() == 1


@pytest.mark.parametrize("start", ["2024-01-01 08:05:01", "2024-01-01 08:20:00", "2024-01-01 08:45:03"])
def test_episodes_since_a_start_equal_those_of_the_whole_past(spark, root, start):
    """Starts on an episode's first reading, inside one, and exactly one gap after a reading."""
    columns = ["station_id", "start_ts", "end_ts", "outage_type", "n_readings", "duration_min"]
    whole = reports.since(jobs.outage_episodes(spark, root), "start_ts", start)
    assert rows(jobs.model(spark, root, start).episodes, *columns) == rows(whole, *columns)


def test_build_job_can_skip_what_depends_on_a_failed_check(spark, tmp_path):
    """Station F has no name here, which fails a check on the staged stations."""
    nameless = fixtures.write_tables(spark, tmp_path, stations=fixtures.station_info({"F": None}))
    assert jobs.build_marts(spark, nameless).count() == 3
    assert jobs.build_marts(spark, nameless, skip_failed_dependants=True).collect() == []
