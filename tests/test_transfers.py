"""Van transfers against a pair-by-pair plan, and station types, on made-up stations."""

import math
import random

import fixtures
from dockpulse import jobs
from dockpulse.operators import station_types, transfers
from fixtures import at


def metres(a, b):
    (x, y), (u, v) = ([math.radians(d) for d in p] for p in (a, b))
    h = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(h)) + 0.5)


def one_by_one(sheet, places, radius_m):
    plan = []
    for hour in {h for h, _, _ in sheet}:
        left = {s: n for h, s, n in sheet if h == hour and n is not None and s in places}
        pairs = sorted((metres(places[a], places[b]), a, b) for a in left for b in left if left[a] < 0 < left[b])
        for distance, a, b in pairs:
            bikes = min(-left[a], left[b])
            if distance <= radius_m and bikes > 0:
                plan.append((hour, a, b, bikes, distance))
                left[a] += bikes
                left[b] -= bikes
    return sorted(plan)


def test_transfers_equal_the_plan_made_pair_by_pair(spark, tmp_path):
    rng = random.Random(3)
    # On a grid, so that many distances tie.
    places = {f"s{i}": (50 + rng.randrange(12) / 200, 4 + rng.randrange(12) / 200) for i in range(60)}
    sheet = [(hour, s, rng.choice([None, -9, -4, -1, 2, 3, 8])) for hour in (7, 8) for s in (*places, "unplaced")]
    dim = spark.createDataFrame([(s, *p) for s, p in places.items()] + [("unplaced", None, 4.0)],
                                "station_id string, latitude double, longitude double")
    table = spark.createDataFrame(sheet, "hour_of_day int, station_id string, bikes_to_move int")
    for radius_m in (900, 5000):
        plan = transfers.transfer_plan(transfers.transfer_pairs(table, dim, radius_m), str(tmp_path / str(radius_m)))
        expected = one_by_one(sheet, places, radius_m)
        assert len(expected) > 20
        assert sorted(tuple(r) for r in plan.collect()) == expected
    nothing = transfers.transfer_pairs(table.where("bikes_to_move > 0"), dim)
    assert transfers.transfer_plan(nothing, str(tmp_path / "none")).count() == 0


def test_types_follow_the_course_of_the_day(spark):
    courses = {"drained": (9.0, 1.0), "filled": (1.0, 9.0), "high": (9.0, 9.0), "low": (1.0, 1.0)}
    rows = [(f"{name}{i}", at(hour, 0), bikes + i / 10, 10.0 - bikes) for name, course in courses.items()
            for i in range(5) for hour, bikes in zip((8, 18), course)]
    rows.append(("high9", at(8, 0), 9.0, 1.0))  # no readings in the evening
    hourly = spark.createDataFrame(rows, "station_id string, hour_ts timestamp, avg_bikes double, avg_docks double")
    typed = station_types.station_types(station_types.fill_profiles(hourly, "2024-01-01 00:00:00")).cache()
    found = {}
    for r in typed.collect():
        found.setdefault(r.station_id[:-1], set()).add(r.station_type)
    assert sorted(t for types in found.values() for t in types) == [1, 2, 3, 4] and len(found) == 4
    centre = {(r.station_type, r.hour_of_day): r.fill for r in station_types.type_profiles(typed).collect()}
    (drained,) = found["drained"]
    assert centre[drained, 8] > 0.85 and centre[drained, 18] < 0.2
    typed.unpersist()


def test_types_are_written_with_their_profiles(spark, tmp_path):
    root = fixtures.write_tables(spark, tmp_path)
    target = str(tmp_path / "profiles")
    typed = jobs.station_types(spark, root, "2024-01-01 00:00:00", profiles_path=target)
    assert {r.station_id for r in typed.collect()} == {r.station_id for r in jobs.station_hour_rates(spark, root).collect()}
    assert spark.read.parquet(target).columns == ["station_type", "hour_of_day", "fill", "n_stations"]
    assert jobs.station_types(spark, root, "2030-01-01 00:00:00").count() == 0
