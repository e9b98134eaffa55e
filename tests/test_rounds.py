"""Rebalancing and maintenance reports on made-up stations, with results worked out by hand."""

import math
import random
from datetime import datetime, timedelta

import pytest

import fixtures
from dockpulse import jobs
from dockpulse.operators import rounds
from dockpulse.plans import report_job
from fixtures import at

START = "2024-01-01 08:00:00"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return fixtures.write_tables(spark, tmp_path_factory.mktemp("rounds"))


def test_standstill_is_the_run_up_to_the_latest_reading(spark, root):
    got = {r.station_id: r for r in jobs.standstill_stations(spark, root, START).collect()}
    b = got["B"]
    assert (b.station_name, b.bikes, b.docks, b.since_ts, b.n_readings, b.n_published_states, b.still_min) == (
        "Beta", 4, 6, at(8, 0), 2, 1, 5.0)
    a = got["A"]  # 8:50 and 9:00 both show 0 and 10; the reading between is out of scope
    assert (a.bikes, a.docks, a.since_ts, a.last_ts, a.n_readings, a.still_min) == (0, 10, at(8, 50), at(9, 0), 2, 10.0)


def hours(spark, rows):
    return spark.createDataFrame(rows, "station_id string, hour_ts timestamp, avg_bikes double, n_outage bigint, "
                                       "empty_pct double, full_pct double, outage_pct double")


def test_profile_follows_local_time_and_merges_the_repeated_hour(spark):
    # 27 October 2024: clocks in Brussels go back from 3:00 to 2:00 at 1:00 UTC.
    sunday = datetime(2024, 10, 27)
    table = hours(spark, [("A", sunday, 0.0, 1, 10.0, 0.0, 10.0), ("A", sunday.replace(hour=1), 0.0, 1, 20.0, 0.0, 20.0),
                          ("A", sunday - timedelta(days=1), 0.0, 1, 40.0, 0.0, 40.0),
                          ("A", sunday - timedelta(days=2), 0.0, 1, 50.0, 5.0, 55.0)])
    got = sorted(tuple(r) for r in rounds.profile_regularity(table, "2024-10-01 00:00:00").collect())
    assert got == [(False, 2, 1, 50.0, 50.0, 50.0, 5.0, 5.0, 5.0), (True, 2, 2, 27.5, 15.0, 40.0, 0.0, 0.0, 0.0)]


def test_sheet_lists_recurring_outages_in_order(spark):
    table = hours(spark, [("A", at(8, 0), 1.0, 2, 50.0, 0.0, 50.0), ("A", at(8, 0) + timedelta(days=1), 2.0, 0, 0.0, 0.0, 0.0),
                          ("B", at(8, 0), 9.5, 1, 0.0, 80.0, 80.0), ("C", at(8, 0), 5.0, 1, 9.0, 0.0, 9.0),
                          ("D", at(8, 0), 3.0, 0, 0.0, 0.0, 0.0), ("E", at(8, 0), 3.0, 1, 1.0, 0.0, 1.0)])
    dim = spark.createDataFrame([(s, s.lower(), None if s == "E" else 10) for s in "ABCDE"],
                                "station_id string, station_name string, capacity int")
    got = [(r.visit_order, r.station_id, r.n_days, r.outage_pct, r.mean_bikes, r.bikes_to_move)
           for r in rounds.station_rebalancing_sheet(table, dim, START).orderBy("visit_order").collect()]
    assert got == [(1, "B", 1, 80.0, 9.5, -5), (2, "A", 2, 25.0, 1.5, 4), (3, "E", 1, 1.0, 3.0, None)]


def test_outages_are_stranded_without_help_nearby(spark):
    # Made-up places: Q lies 111 m north of P, R far away; S has no position.
    dim = spark.createDataFrame([("P", 50.0, 4.0), ("Q", 50.001, 4.0), ("R", 51.0, 4.0), ("S", None, 4.0)],
                                "station_id string, latitude double, longitude double")
    rows = [("P", at(8, 0), 0, 9), ("Q", at(8, 0), 1, 8), ("P", at(8, 5), 0, 9), ("Q", at(8, 5), 0, 9),
            ("P", at(8, 10), 0, 9), ("R", at(8, 0), 9, 0), ("S", at(8, 10), 5, 5)]
    readings = spark.createDataFrame([(*r, r[2] == 0, r[2] == 0 or r[3] == 0) for r in rows],
                                     "station_id string, snapshot_ts timestamp, bikes int, docks int, "
                                     "is_empty boolean, is_outage boolean")
    got = sorted(tuple(r) for r in rounds.outages_without_alternative(readings, dim, START).collect())
    assert got == [("P", 1, 3, 3, 2, 66.67), ("Q", 1, 2, 1, 1, 50.0), ("R", 0, 1, 1, 1, 100.0)]
    alone = rounds.outages_without_alternative(readings, dim, START, radius_m=100).collect()
    assert all(r.n_stranded == r.n_outage for r in alone)


@pytest.mark.parametrize("radius_m", [500, 5_000])
def test_neighbours_equal_all_pairs(spark, radius_m):
    rng = random.Random(5)
    centres = [(48.85, 2.35), (-17.0, 180.0), (0.0, 0.0), (69.6, 18.9)]
    places = []
    for i in range(240):
        lat, lon = centres[i % 4]
        lat, lon = lat + rng.uniform(-0.03, 0.03), lon + rng.uniform(-0.05, 0.05)
        places.append((f"{i}", lat, lon - 360 if lon > 180 else lon))

    def metres(a, b):
        (x, y), (u, v) = (map(math.radians, p[1:]) for p in (a, b))
        h = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(h))

    expected = sorted((a[0], b[0]) for a in places for b in places if a != b and metres(a, b) <= radius_m)
    table = spark.createDataFrame(places, "station_id string, latitude double, longitude double")
    assert sorted(tuple(r) for r in rounds.neighbour_stations(table, radius_m).collect()) == expected


def test_reports_read_a_finished_build(spark, root, tmp_path, monkeypatch):
    m = jobs.model(spark, root)
    jobs.build.build_marts(m.keyed, m.station_info, str(tmp_path))
    monkeypatch.setattr(jobs.build, "build_marts", None)  # a second build would fail
    got = {(r.report, r.item, r.measure): r.value
           for r in jobs.reports_from_build(spark, root, START, warehouse=str(tmp_path)).collect()}
    assert {name for name, _, _ in got} == set(report_job.REPORTS) - {"top_outage_stations"}
    assert got["collection_coverage", "", "n_snapshots"] == 11
    assert got["collection_coverage", "", "first_ts"] == 1704096000
    assert got["episode_duration_stats", "full", "mean_min"] == 12.5
    assert got["hourly_outage_profile", "8", "empty_pct"] == 21.43


def test_reports_since_a_start_equal_those_over_all_history(spark, root):
    late = "2024-01-01 08:30:00"
    m = jobs.model(spark, root)
    got = jobs.hourly_outage_profile(spark, root, late).collect()
    assert got == jobs.reports.hourly_outage_profile(m.hourly, late).collect()
    assert [r.hour_of_day for r in got] == [9]  # the hour that holds the start is left out
    for start in (late, "2024-01-01 08:50:00"):  # at 8:50 an episode is already going on
        since_start = jobs.model(spark, root, start).episodes.drop("episode_no")
        expected = jobs.reports.since(m.episodes, "start_ts", start).drop("episode_no")
        assert sorted(since_start.collect()) == sorted(expected.collect())
