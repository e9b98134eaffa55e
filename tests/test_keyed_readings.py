"""How landed rows are keyed: each row is shuffled once, and not sorted before that."""

from pyspark.sql import functions as F

import fixtures
from dockpulse import jobs
from dockpulse.operators import diagnostics, staging
from dockpulse.sources import schemas
from dockpulse.streaming import marts as stream_marts


def landed(spark, rows):
    """Landed rows from ``(hour, minute, station, bikes, batch_id, pos)``, made up for the tests."""
    return spark.createDataFrame(
        [(fixtures.at(h, m), sid, 0, bikes, bikes, 5, 1, 1, 1, None, fixtures.at(12, 0), batch, pos)
         for h, m, sid, bikes, batch, pos in rows], schemas.LANDED_READINGS)


ROWS = [(8, 0, "A", 3, 1, 0), (8, 0, "A", 4, 2, 0), (8, 0, "A", 3, 3, 0), (8, 0, "A", None, 4, 0),
        (8, 0, "B", None, 1, 1), (8, 0, "B", None, 2, 1), (23, 59, "A", 7, 5, 1), (23, 59, "A", 6, 5, 0)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_are_shuffled_once_and_not_sorted_before(spark):
    keyed = staging.stored_readings(landed(spark, ROWS))
    plan = plan_of(keyed)
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]
    assert {(r.station_id, r.snapshot_ts.minute, r.num_bikes_total) for r in keyed.collect()} == {
        ("A", 0, 3), ("B", 0, None), ("A", 59, 6)}


def test_unused_columns_of_readings_are_not_shuffled(spark):
    plan = plan_of(staging.stored_readings(landed(spark, ROWS)).select("station_id", "is_installed"))
    assert "last_reported" not in plan[plan.index("Exchange"):].split("Scan")[0]


def test_columns_that_change_together_are_shuffled_side_by_side(spark):
    shuffled = staging.by_station_day(landed(spark, ROWS))
    assert shuffled.columns[-5:] == ["num_docks_available", "pos", "snapshot_ts", "landed_at", "batch_id"]
    assert set(shuffled.columns) == {*schemas.LANDED_READINGS.names, "_day"}


def test_conflicts_count_versions_without_copying_rows(spark):
    found = diagnostics.duplicate_key_conflicts(landed(spark, ROWS))
    assert "Expand" not in plan_of(found)
    assert {(r.station_id, r.snapshot_ts.minute, r.n_rows, r.n_versions, r.n_batches) for r in found.collect()} == {
        ("A", 0, 4, 3, 4), ("A", 59, 2, 2, 1)}


def test_reports_since_a_start_key_the_readings_once(spark, tmp_path, monkeypatch):
    landed(spark, ROWS).write.parquet(f"{tmp_path}/status_rows.parquet")
    spark.createDataFrame(fixtures.station_info(), schemas.STATIONS).write.parquet(f"{tmp_path}/station_info.parquet")
    calls, key = [], staging.stored_readings
    monkeypatch.setattr(staging, "stored_readings", lambda rows: calls.append(1) or key(rows))
    model = jobs.model(spark, str(tmp_path), fixtures.at(9, 0))
    assert model.in_scope.count() == 1
    assert model.keyed.inputFiles() and set(model.in_scope.inputFiles()) <= set(
        model.keyed.inputFiles() + model.dim.inputFiles())
    assert len(calls) == 1


def test_log_keeps_one_copy_of_a_row_and_a_replay_adds_none(spark, tmp_path):
    rows = landed(spark, ROWS)
    for _ in range(2):
        stream_marts.append_landed(rows.unionAll(rows), str(tmp_path))
        log = stream_marts.read_log(spark, str(tmp_path))
        assert log.count() == len(ROWS) == log.select("batch_id", "pos").distinct().count()
        assert log.where(F.col("snapshot_date").isNull()).isEmpty()


def test_logged_readings_are_not_shuffled_again(spark, tmp_path):
    rows = landed(spark, ROWS)
    late = landed(spark, [(8, 0, "A", 9, 0, 0), (8, 0, "C", 1, 0, 1)])  # the copy of A arrived before all others
    stream_marts.append_landed(rows.unionAll(rows), str(tmp_path))
    logged = stream_marts.logged_readings(spark, str(tmp_path))
    assert "Exchange" not in plan_of(logged)
    assert sorted(map(str, logged.collect())) == sorted(map(str, staging.stored_readings(rows).collect()))
    stream_marts.append_landed(late, str(tmp_path))
    logged = stream_marts.logged_readings(spark, str(tmp_path))
    assert sorted(map(str, logged.collect())) == sorted(map(str, staging.stored_readings(rows.unionAll(late)).collect()))
