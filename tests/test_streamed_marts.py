"""Streamed hourly and episode facts over several micro-batches equal the batch facts."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import fixtures
import oracle
from dockpulse import jobs
from dockpulse.sources import schemas
from dockpulse.sources.tables import has_days, new_run_dir, read_days, read_input, replace_days
from dockpulse.streaming import marts as stream_marts


def landing_folder(spark, folder, parts=4, shuffled=False):
    """Land the status rows as several files, split by landing time as a collector would.

    ``shuffled`` splits by file id instead, so every micro-batch mixes old and
    new snapshots and earlier copies of stored keys arrive late.
    """
    rows = read_input(spark, folder, "status_rows")
    bounds = rows.agg(F.min("landed_at").cast("double"), F.max("landed_at").cast("double")).first()
    width = (bounds[1] - bounds[0]) / parts or 1.0
    part = F.least(F.floor((F.col("landed_at").cast("double") - bounds[0]) / width), F.lit(parts - 1))
    if shuffled:
        part = F.pmod(F.xxhash64("batch_id"), F.lit(parts))
    landing = new_run_dir(spark, "test-landing")
    for i in range(parts):
        rows.where(part == i).coalesce(1).write.parquet(f"{landing}/part={i:02d}")
    return landing


@pytest.mark.parametrize("shuffled", [False, True])
def test_streamed_facts_equal_batch_over_several_batches(spark, data_dir, shuffled):
    folder = os.path.join(data_dir, "sf0.001")
    landing = landing_folder(spark, folder, shuffled=shuffled)
    stations = read_input(spark, folder, "station_info")
    for mart, batch in ((stream_marts.HOURLY, "station_hour_rates"),
                        (stream_marts.EPISODES, "outage_episodes")):
        warehouse = new_run_dir(spark, "test-stream-marts")
        got = stream_marts.stream_mart(spark, f"{landing}/*", stations, warehouse,
                                       f"{warehouse}/_checkpoints", mart, max_files_per_trigger=1)
        assert oracle.spark_rows(got) == oracle.spark_rows(getattr(jobs, batch)(spark, folder))


def test_failed_write_keeps_the_past_of_a_station_that_became_active(spark, tmp_path, monkeypatch):
    # Made-up station B has no free dock until its second day.
    first = [(fixtures.at(8, 0), "B", 0, 10, 10, 0), (fixtures.at(8, 5), "B", 0, 10, 10, 0)]
    second = [(fixtures.at(8, 0) + timedelta(days=1), "B", 0, 4, 4, 6)]
    for number, part in enumerate([first, second]):
        rows = [(ts, sid, *counts, 1, 1, 1, ts, ts, number, i) for i, (ts, sid, *counts) in enumerate(part)]
        spark.createDataFrame(rows, schemas.LANDED_READINGS).coalesce(1).write.parquet(f"{tmp_path}/rows/part={number}")
    stations = spark.createDataFrame(fixtures.station_info(), schemas.STATIONS)

    def run(mart):
        return stream_marts.stream_mart(spark, f"{tmp_path}/rows/*", stations, f"{tmp_path}/warehouse",
                                        f"{tmp_path}/progress-{mart}", mart, max_files_per_trigger=1)

    def fail(*args, **kwargs):
        raise OSError("made-up failure of the write")

    for mart, step, expected in ((stream_marts.HOURLY, "_hourly_for", 2), (stream_marts.EPISODES, "station_cuts", 1)):
        with monkeypatch.context() as broken:
            whole = getattr(stream_marts, step)
            calls = []
            # The hourly fact passes this step in the first batch too; the episode fact only in the second.
            broken.setattr(stream_marts, step, lambda *a: fail() if calls or mart == stream_marts.EPISODES
                           else calls.append(1) or whole(*a))
            with pytest.raises(StreamingQueryException):
                run(mart)
        assert run(mart).count() == expected


def test_late_copy_takes_a_stations_activity_away_without_a_rebuild(spark, tmp_path, monkeypatch):
    # Made-up station B seems to have a free dock on its first day, until an older copy of that reading lands.
    next_day = fixtures.at(8, 0) + timedelta(days=1)
    files = [(2, [("A", fixtures.at(8, 0), 0, 5), ("A", fixtures.at(8, 5), 5, 0), ("A", next_day, 0, 9), ("B", fixtures.at(9, 0), 1, 1)]),
             (3, [("B", next_day, 0, 4), ("A", next_day + timedelta(minutes=5), 3, 6)]),
             (1, [("B", fixtures.at(9, 0), 0, 1)])]
    for number, (batch, part) in enumerate(files):
        rows = [(ts, sid, bikes, 0, bikes, docks, 1, 1, 1, ts, fixtures.at(10, batch), batch, i)
                for i, (sid, ts, bikes, docks) in enumerate(part)]
        spark.createDataFrame(rows, schemas.LANDED_READINGS).coalesce(1).write.parquet(f"{tmp_path}/rows/part={number}")
    stations = spark.createDataFrame(fixtures.station_info(), schemas.STATIONS)
    rebuilds = []
    whole = stream_marts._all_states
    monkeypatch.setattr(stream_marts, "_all_states", lambda *a: rebuilds.append(a[2]) or whole(*a))
    facts = {mart: stream_marts.stream_mart(spark, f"{tmp_path}/rows/*", stations, f"{tmp_path}/warehouse",
                                            f"{tmp_path}/progress-{mart}", mart, max_files_per_trigger=1)
             for mart in (stream_marts.HOURLY, stream_marts.EPISODES)}
    assert rebuilds == [stream_marts.HOURLY, stream_marts.EPISODES]
    assert {(r.station_id, r.hour_ts, r.n_readings) for r in facts[stream_marts.HOURLY].collect()} == {
        ("A", fixtures.at(8, 0), 2), ("A", next_day, 2)}
    assert sorted((r.station_id, r.episode_no, r.start_ts) for r in facts[stream_marts.EPISODES].collect()) == [
        ("A", 1, fixtures.at(8, 0)), ("A", 2, next_day)]


def test_days_are_replaced_one_by_one(spark, tmp_path):
    table, schema = f"{tmp_path}/table", "station_id string, at timestamp"

    def held():
        return {tuple(r) for r in read_days(spark, table, rows([]).schema).collect()}

    def rows(data):
        return spark.createDataFrame(data, schema)

    days = [fixtures.at(8, 0) + timedelta(days=i) for i in range(3)]
    assert not has_days(spark, table) and held() == set()
    replace_days(rows([("A", day) for day in days]), "at", table)
    replace_days(rows([("B", days[1])]), "at", table, {days[1].date(), days[2].date()})
    assert held() == {("A", days[0]), ("B", days[1])}
    assert read_days(spark, table, rows([]).schema, {days[0].date()}).count() == 1
    replace_days(rows([]), "at", table)
    assert has_days(spark, table) and held() == set()
