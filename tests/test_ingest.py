"""Ingestion laws: replays change nothing, stored rows win, streams equal batch."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

import fixtures
import oracle
from dockpulse import jobs
from dockpulse.sources import schemas
from dockpulse.sources.tables import (append_readings, new_run_dir, read_input,
                                      read_readings)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_ingest_adds_exactly_the_appended_rows(spark, folder):
    stored = oracle.spark_rows(jobs.stored_readings(spark, folder))[1]
    added = oracle.spark_rows(jobs.append_status_rows(spark, folder))[1]
    after = oracle.spark_rows(jobs.ingest_status_files(spark, folder))[1]
    assert after == oracle.normalise(stored + added)
    assert not {(r[0], r[1]) for r in added} & {(r[0], r[1]) for r in stored}


def test_station_upsert_keeps_absent_stations(spark, folder):
    before = {r.station_id for r in read_input(spark, folder, "station_info").collect()}
    after = jobs.ingest_information_files(spark, folder).collect()
    assert before <= {r.station_id for r in after}
    assert len(after) == len({r.station_id for r in after})


def test_receipts_count_rows_stored(spark, folder):
    receipts = jobs.ingest_receipt(spark, folder).collect()
    stored = {r.snapshot_ts: r.n for r in jobs.ingest_status_files(spark, folder)
              .groupBy("snapshot_ts").agg(F.count("*").alias("n")).collect()}
    assert all(r.n_stored == stored.get(r.snapshot_ts, 0) for r in receipts)


@pytest.mark.parametrize("stream,batch", [
    ("stream_ingest_feed", "ingest_status_files"),
    ("stream_quarantine_payloads", "rejected_payloads"),
    ("stream_ingest_receipts", "ingest_receipt"),
    ("stream_station_hour_rates", "station_hour_rates"),
    ("stream_outage_episodes", "outage_episodes"),
])
def test_stream_equals_batch(spark, folder, stream, batch):
    assert (oracle.spark_rows(getattr(jobs, stream)(spark, folder))
            == oracle.spark_rows(getattr(jobs, batch)(spark, folder)))


def test_stream_freshness_equals_batch(spark, folder):
    as_of = "2026-03-06 00:00:00"
    assert (jobs.stream_source_freshness(spark, folder, as_of).collect()
            == jobs.source_freshness(spark, folder, as_of).collect())


def test_only_days_of_several_runs_are_compared(spark, capsys):
    """Made-up readings: one day written by a single run, the next one by two."""
    def copy(day, station, bikes, landed):
        ts = fixtures.at(8, 0) + timedelta(days=day)
        return (ts, station, 0, bikes, bikes, 5, 1, 1, 1, ts, landed and ts + timedelta(minutes=landed), landed, 0)

    warehouse = new_run_dir(spark, "test-days")
    append_readings(spark.createDataFrame([copy(0, "A", 1, None), copy(0, "B", 2, None)], schemas.READING_COPIES), warehouse)
    read_readings(spark, warehouse).explain()
    assert "Exchange" not in capsys.readouterr().out
    append_readings(spark.createDataFrame([copy(1, "A", 3, 9), copy(1, "B", 4, 9)], schemas.READING_COPIES), warehouse)
    append_readings(spark.createDataFrame([copy(1, "A", 5, 2), copy(1, "C", 6, 2)], schemas.READING_COPIES), warehouse)
    found = {(r.snapshot_ts.day, r.station_id, r.num_bikes_total) for r in read_readings(spark, warehouse).collect()}
    assert found == {(1, "A", 1), (1, "B", 2), (2, "A", 5), (2, "B", 4), (2, "C", 6)}
    assert read_readings(spark, warehouse).count() == 5
