"""Traffic, outage durations, versions and restated results on made-up stations, worked out by hand."""

from datetime import datetime, timedelta

import pytest

import fixtures
from dockpulse import jobs
from dockpulse.operators import changes, networks, survival, traffic
from fixtures import DAY, at

START = "2024-01-01 08:00:00"


def test_flows_count_steps_without_holes(spark):
    midnight = DAY + timedelta(days=1)
    rows = [("A", at(8, 0), 5), ("A", at(8, 10), 2), ("A", at(8, 20), 6), ("A", at(8, 36), 0),  # 16 minutes: a hole
            ("A", midnight - timedelta(minutes=6), 3), ("A", midnight + timedelta(minutes=4), 4),
            ("B", at(9, 0), 1), ("B", at(9, 15), 1), ("C", at(9, 0), 7), ("A", at(7, 55), 9)]
    readings = spark.createDataFrame(rows, "station_id string, snapshot_ts timestamp, bikes int")
    got = sorted(tuple(r) for r in traffic.bike_flows(readings, START).collect())
    assert got == [("A", 0, 10.0, 6.0, 0.0, 6.0), ("A", 8, 20.0, 12.0, 9.0, 3.0), ("B", 9, 15.0, 0.0, 0.0, 0.0)]


def test_flows_leave_unknown_counters_out(spark, tmp_path):
    root = fixtures.write_tables(spark, tmp_path)
    got = {(r.station_id, r.hour_of_day): r for r in jobs.bike_flows(spark, root, START).collect()}
    assert ("A", 9) not in got  # the only reading in scope has no number of bikes
    assert got["A", 8].observed_min == pytest.approx(5 + 15 + 5 + 5 + 4.95)  # 15 min and 3 s are a hole


def test_survival_counts_cut_off_episodes_as_long_as_watched(spark):
    rows = [("empty", 10.0, True), ("empty", 10.0, False), ("empty", 20.0, False), ("empty", 30.0, True),
            ("full", 5.0, True), ("full", 15.0, True)]
    watched = spark.createDataFrame(rows, "outage_type string, duration_min double, end_seen boolean")
    got = sorted(tuple(r) for r in survival.outage_survival(watched).collect())
    assert got == [("empty", 10.0, 4, 1, 75.0), ("empty", 30.0, 1, 1, 0.0),
                   ("full", 5.0, 2, 1, 50.0), ("full", 15.0, 1, 1, 0.0)]


def test_episodes_are_watched_if_their_edges_are(spark):
    rows = [("A", at(8, 0), 0), ("A", at(8, 5), 1), ("A", at(8, 10), 1), ("A", at(8, 15), 0),  # both edges seen
            ("A", at(8, 20), 1), ("A", at(8, 40), 1), ("A", at(8, 45), 0),  # the first is cut off, the second came unseen
            ("B", at(8, 0), 1), ("B", at(8, 5), 0), ("B", at(8, 10), 1)]
    readings = spark.createDataFrame([(s, t, bool(o), False) for s, t, o in rows],
                                     "station_id string, snapshot_ts timestamp, is_outage boolean, is_full boolean")
    got = sorted((r.station_id, r.start_ts, r.duration_min, r.end_seen)
                 for r in survival.watched_episodes(readings, START).collect())
    assert got == [("A", at(8, 5), 10.0, True), ("A", at(8, 20), 5.0, False), ("B", at(8, 10), 5.0, False)]


def test_history_keeps_each_version_and_its_period(spark):
    columns = "station_id string, station_code string, name string, lat double, lon double, capacity int"
    stored = spark.createDataFrame([("A", "1", "Alpha", 1.0, 2.0, 10, at(8, 0)), ("B", None, None, None, None, None, at(8, 0))],
                                   columns + ", loaded_at timestamp")
    files = [("A", 12, at(8, 0), 5, 0), ("A", 11, at(8, 0), 5, 1), ("A", 11, at(9, 0), 6, 0),
             ("A", 10, at(10, 0), 7, 0), ("A", 11, at(11, 0), 8, 0), ("A", 11, at(12, 0), 9, 0)]
    entries = spark.createDataFrame([(s, "1", "Alpha", 1.0, 2.0, c, t, f, p) for s, c, t, f, p in files],
                                    columns + ", landed_at timestamp, file_id long, pos int")
    got = sorted((r.station_id, r.valid_from, r.valid_to, r.capacity)
                 for r in changes.station_history(stored, entries).collect())
    assert got == [("A", at(8, 0), at(10, 0), 11), ("A", at(10, 0), at(11, 0), 10), ("A", at(11, 0), None, 11),
                   ("B", at(8, 0), None, None)]


def test_restated_rows_leave_growth_out(spark):
    columns = "station_id string, start_ts timestamp, episode_no long, duration_min double"
    old = spark.createDataFrame([("A", at(8, 0), 1, 5.0), ("A", at(9, 0), 2, 5.0), ("B", at(8, 0), 1, None)], columns)
    new = spark.createDataFrame([("A", at(8, 0), 1, 9.0), ("A", at(8, 30), 2, 5.0), ("A", at(11, 0), 3, 5.0),
                                 ("B", at(8, 0), 7, None)], columns)
    until = int((at(10, 0) - datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    got = [tuple(r) for r in changes.restated_rows("fct_outage_episode", old, new, until).collect()]
    assert got == [("fct_outage_episode", "A", 1, 1, 1)]


def test_networks_are_compared_by_local_hour(spark):
    columns = "station_id string, hour_ts timestamp, empty_pct double, full_pct double"
    west = spark.createDataFrame([("A", at(13, 0), 10.01, 0.0), ("B", at(13, 0), 10.02, 0.0)], columns)
    east = spark.createDataFrame([("A", at(7, 0), 0.0, 5.0), ("A", at(8, 0), 1.0, 1.0)], columns)
    got = sorted(tuple(r) for r in networks.network_comparison(
        {"west": ("America/New_York", west), "east": ("Europe/Brussels", east)}, "2024-01-01 00:00:00").collect())
    assert got == [("east", 8, 1, 0.0, 5.0, -5.01, 2.5), ("east", 9, 1, 1.0, 1.0, 0.0, 0.0),
                   ("west", 8, 2, 10.02, 0.0, 5.01, -2.5)]


def test_files_restate_results_once(spark, data_dir, tmp_path):
    """Once the landed files are in the tables, ingesting them again changes nothing."""
    source = f"{data_dir}/sf0.001"
    m = jobs.model(spark, source)
    assert jobs.restated_results(spark, source).count() > 0
    warehouse = str(tmp_path / "warehouse")
    jobs.ingest.seed_tables(warehouse, readings=m.readings, stations=m.station_info)
    jobs.ingest.ingest_status_files(m.status_payloads, warehouse)
    jobs.ingest.ingest_information_files(m.info_payloads, warehouse)
    after = jobs.Model(spark, source)
    arrival = {"landed_at": "snapshot_ts", "batch_id": "0L", "pos": "0"}
    (jobs.read_readings(spark, warehouse).selectExpr("*", *(f"{v} as {k}" for k, v in arrival.items()))
     .write.parquet(str(tmp_path / "status_rows.parquet")))
    jobs.ingest.read_stations(spark, warehouse).write.parquet(str(tmp_path / "station_info.parquet"))
    after.status_payloads.write.parquet(str(tmp_path / "status_payloads.parquet"))
    after.info_payloads.write.parquet(str(tmp_path / "info_payloads.parquet"))
    assert jobs.restated_results(spark, str(tmp_path)).collect() == []
