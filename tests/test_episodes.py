"""The two-level episode windows equal one window over each station's whole history."""

import random
from datetime import datetime, timedelta

from dockpulse.operators import episodes


def readings(seed, n_stations=4, n=400):
    rng = random.Random(seed)
    rows = []
    for s in range(n_stations):
        t = datetime(2024, 1, 1) + timedelta(minutes=rng.randint(0, 90))
        for _ in range(n):
            t += timedelta(seconds=rng.choice([300, 300, 600, 900, 903, 3600, 7200]))
            empty = rng.random() < 0.2
            full = (not empty) and rng.random() < 0.2
            rows.append((f"s{s}", t, empty or full, full))
    return rows


def test_bucketed_windows_equal_whole_history(spark):
    df = spark.createDataFrame(readings(7), "station_id string, snapshot_ts timestamp, is_outage boolean, is_full boolean")
    cols = ["station_id", "snapshot_ts", "prev_ts", "prev_is_outage", "next_ts", "episode_start",
            "row_end", "episode_no"]
    fine = episodes.episode_markers(df, bucket_hours=1).select(*cols).collect()
    whole = episodes.episode_markers(df, bucket_hours=24 * 365 * 50).select(*cols).collect()
    assert sorted(fine) == sorted(whole)
    a = episodes.episodes_from_readings(df, bucket_hours=2).collect()
    b = episodes.episodes_from_readings(df, bucket_hours=24 * 365 * 50).collect()
    assert sorted(a) == sorted(b)
