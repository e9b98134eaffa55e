"""Outage alerts and forecasts on made-up stations, and streamed alerts against a plain version."""

import os
from datetime import timedelta

import pytest

import fixtures
from dockpulse import jobs
from dockpulse.operators import alerts, forecast
from dockpulse.sources.tables import new_run_dir, read_input
from dockpulse.streaming import marts as stream_marts
from fixtures import at
from test_streamed_marts import landing_folder


def test_alert_is_the_first_reading_that_is_due(spark, tmp_path):
    # G is empty for exactly 30 minutes and on; H recovers at 30 minutes; I turns full, then recovers.
    flags = (1, 1, 1)
    extra = [("G", at(8, 0) + timedelta(minutes=10 * i), 0, 10, flags, None) for i in range(5)]
    extra += [("H", at(8, 0) + timedelta(minutes=15 * i), i // 2, 10, flags, None) for i in range(3)]
    extra += [("I", at(8, 0) + timedelta(minutes=14 * i), 0 if i < 2 else 10, 0 if i > 1 else 10, flags, None) for i in range(4)]
    extra += [("I", at(9, 0), 5, 5, flags, None)]
    extra += [(s, at(7, 0), 5, 5, flags, None) for s in "GHI"]
    stations = fixtures.station_info() + [(s, s, s, 48.5, 2.25, 10, fixtures.DAY) for s in "GHI"]
    m = jobs.model(spark, fixtures.write_tables(spark, tmp_path, fixtures.status_rows(extra), stations))
    got = {tuple(r) for r in alerts.outage_alerts(m.episodes, m.in_scope).collect()}
    assert got == {("G", at(8, 0), at(8, 30), "empty", 0, 10, True), ("I", at(8, 0), at(8, 42), "full", 10, 0, False)}


def plain_alerts(model, min_minutes):
    """The same alerts from each station's readings in order."""
    stations = {}
    for r in model.in_scope.orderBy("station_id", "snapshot_ts").collect():
        stations.setdefault(r.station_id, []).append(r)
    found = set()
    for station, rows in stations.items():
        episodes, before = [], None
        for r in rows:
            if r.is_outage:
                if before is None or not before.is_outage or r.snapshot_ts - before.snapshot_ts > timedelta(minutes=15):
                    episodes.append([])
                episodes[-1].append(r)
            before = r
        for episode in episodes:
            start = episode[0].snapshot_ts
            due = [r for r in episode if r.snapshot_ts - start >= timedelta(minutes=min_minutes)]
            if due:
                found.add((station, start, due[0].snapshot_ts, "empty" if due[0].is_empty else "full", due[0].bikes,
                           due[0].docks, episode[-1] is rows[-1]))
    return found


@pytest.mark.parametrize("shuffled", [False, True])
def test_streamed_alerts_over_several_batches(spark, data_dir, shuffled):
    folder = os.path.join(data_dir, "sf0.001")
    warehouse = new_run_dir(spark, "test-alerts")
    got = stream_marts.stream_outage_alerts(
        spark, f"{landing_folder(spark, folder, shuffled=shuffled)}/*", read_input(spark, folder, "station_info"),
        warehouse, f"{warehouse}/_checkpoints", min_minutes=20, max_files_per_trigger=1)
    expected = plain_alerts(jobs.model(spark, folder), 20)
    assert expected and {tuple(r) for r in got.collect()} == expected


def made_up_hours(spark, rows):
    return spark.createDataFrame([(s, at(0, 0) + timedelta(hours=h), float(left), 20.0, out) for s, h, left, out in rows],
                                 "station_id string, hour_ts timestamp, avg_bikes double, avg_docks double, n_outage bigint")


def test_outcome_needs_both_following_hours(spark):
    table = made_up_hours(spark, [("A", 0, 3, 0), ("A", 1, 2, 0), ("A", 2, 0, 1), ("A", 3, 4, 0), ("A", 4, 9, 0), ("A", 5, 15, 0)])
    got = {r.hour_ts.hour: (r.left, r.fell_into_outage) for r in forecast.healthy_hours(table).collect()}
    assert got == {0: (3, True), 1: (2, True), 3: (4, False), 4: (9, None), 5: (12, None)}
    learnt = forecast.learning_hours(forecast.healthy_hours(table), at(3, 0)).collect()
    assert [r.hour_ts.hour for r in learnt] == [0]  # hours 1 and 2 end by 3:00, those after hour 1 do not


def test_forecast_learns_which_stations_run_out(spark):
    # Station A falls out every third hour, B never does.
    table = made_up_hours(spark, [(s, h, 5, int(s == "A" and h % 3 == 2)) for s in "AB" for h in range(100)])
    cutoff, healthy = forecast.default_cutoff(table), forecast.healthy_hours(table)
    rows = forecast.outage_forecast(healthy, forecast.learning_hours(healthy, cutoff), cutoff).collect()
    assert min(r.hour_ts for r in rows) == at(0, 0) + timedelta(hours=80)  # after 80 of 100 hours
    assert all((r.p_outage > 0.7) if r.station_id == "A" else (r.p_outage < 0.3) for r in rows)
    unlearnt = forecast.outage_forecast(healthy, healthy.limit(0), cutoff).select("p_outage").distinct().collect()
    assert [r.p_outage for r in unlearnt] == [0.5]
