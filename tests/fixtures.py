"""Small hand-made station data (all invented) with the edge cases of the rules."""

from __future__ import annotations

from datetime import datetime

from dockpulse.sources import schemas

DAY = datetime(2024, 1, 1)


def at(hh, mm, ss=0):
    return DAY.replace(hour=hh, minute=mm, second=ss)


# station, time, bikes, docks, (installed, renting, returning), last_reported
READINGS = [
    ("A", at(8, 0), 5, 5, (1, 1, 1), at(8, 0)),
    ("A", at(8, 5), 0, 10, (1, 1, 1), at(8, 5)),
    ("A", at(8, 20), 0, 10, (1, 1, 1), at(8, 5)),
    ("A", at(8, 25), 3, 7, (1, 1, 1), at(8, 25)),
    ("A", at(8, 30), 10, 0, (1, 1, 1), at(8, 30)),
    ("A", at(8, 45, 3), 10, 0, (1, 1, 1), at(8, 30)),
    ("A", at(8, 50), 0, 10, (1, 1, 1), None),
    ("A", at(8, 55), 4, 6, (1, 0, 1), at(8, 55)),
    ("A", at(9, 0), None, 10, (1, 1, 1), at(9, 0)),
    ("A", at(9, 5), 0, 0, (1, 1, 1), at(9, 5)),
    ("A", at(9, 10), 2, 8, (1, None, 1), at(9, 10)),
    ("B", at(8, 0), 4, 6, (1, 1, 1), at(8, 0)),
    ("B", at(8, 5), 4, 6, (1, 1, 1), at(8, 0)),
    ("C", at(8, 0), 0, 20, (1, 1, 1), at(8, 0)),
    ("C", at(8, 5), 7, 13, (0, 1, 1), at(8, 5)),
    ("E", at(8, 0), 0, 10, (1, 1, 1), at(8, 0)),
    ("F", at(8, 0), 10, 0, (1, 1, 1), at(8, 0)),
]

STATIONS = [
    ("A", "101", "  Alpha "),
    ("B", "102", "Beta"),
    ("C", "103", "Gamma"),
    ("D", "104", "Delta"),
    ("F", "106", "Phi"),
]


def status_rows(extra=()):
    rows = []
    for i, (sid, ts, bikes, docks, flags, lr) in enumerate(list(READINGS) + list(extra)):
        mecha = None if bikes is None else bikes // 2
        ebike = None if bikes is None else bikes - bikes // 2
        rows.append((ts, sid, mecha, ebike, bikes, docks, *flags, lr,
                     ts.replace(second=30) if ts.second == 0 else ts, 1000 + i, 0))
    return rows


def station_info(rename=None):
    rename = rename or {}
    return [(sid, code, rename.get(sid, name), 48.5, 2.25, 10, DAY) for sid, code, name in STATIONS]


def write_tables(spark, folder, rows=None, stations=None):
    """Write the made-up tables as ``<folder>/<name>.parquet`` and return the folder."""
    spark.createDataFrame(rows if rows is not None else status_rows(),
                          schemas.LANDED_READINGS).write.parquet(f"{folder}/status_rows.parquet")
    spark.createDataFrame(stations if stations is not None else station_info(),
                          schemas.STATIONS).write.parquet(f"{folder}/station_info.parquet")
    return str(folder)
