"""Explicit schemas of the stored tables.

The feed is schemaless JSON; everything after parsing is typed. Ids stay
strings, counters are ints, flags are 0/1 smallints, times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READING_COLUMNS = [
    "snapshot_ts",
    "station_id",
    "num_bikes_mecha",
    "num_bikes_ebike",
    "num_bikes_total",
    "num_docks_available",
    "is_installed",
    "is_renting",
    "is_returning",
    "last_reported",
]

# Values of a reading other than its key, in table order.
READING_VALUE_COLUMNS = READING_COLUMNS[2:]

READINGS = StructType(
    [
        StructField("snapshot_ts", TimestampType(), False),
        StructField("station_id", StringType(), False),
        StructField("num_bikes_mecha", IntegerType()),
        StructField("num_bikes_ebike", IntegerType()),
        StructField("num_bikes_total", IntegerType()),
        StructField("num_docks_available", IntegerType()),
        StructField("is_installed", ShortType()),
        StructField("is_renting", ShortType()),
        StructField("is_returning", ShortType()),
        StructField("last_reported", TimestampType()),
    ]
)

# Landed station entries before de-duplication: a reading plus its arrival.
LANDED_READINGS = StructType(
    READINGS.fields
    + [
        StructField("landed_at", TimestampType(), False),
        StructField("batch_id", LongType(), False),
        StructField("pos", IntegerType(), False),
    ]
)

STATIONS = StructType(
    [
        StructField("station_id", StringType(), False),
        StructField("station_code", StringType()),
        StructField("name", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("capacity", IntegerType()),
        StructField("loaded_at", TimestampType(), False),
    ]
)

STATION_COLUMNS = [f.name for f in STATIONS.fields]

# What decides between copies of a key: when the file landed, which file, and the place in it.
FILE_ARRIVAL = ["landed_at", "file_id", "pos"]

# Stored copies keep their arrival. Rows loaded from an existing table have none.
READING_COPIES = StructType(
    READINGS.fields
    + [
        StructField("landed_at", TimestampType()),
        StructField("file_id", LongType()),
        StructField("pos", IntegerType()),
    ]
)

STATION_COPIES = StructType(
    STATIONS.fields
    + [
        StructField("file_id", LongType()),
        StructField("pos", IntegerType()),
    ]
)

PAYLOADS = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("path", StringType(), False),
        StructField("landed_at", TimestampType(), False),
        StructField("body", StringType(), False),
    ]
)

REJECTED = StructType(
    [
        StructField("source", StringType(), False),
        StructField("file_id", LongType(), False),
        StructField("path", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("reason", StringType(), False),
    ]
)

# Entries read per usable status file and snapshot.
LANDED_READS = StructType(
    [
        StructField("file_id", LongType()),
        StructField("snapshot_ts", TimestampType()),
        StructField("n_read", LongType()),
    ]
)

RECEIPTS = StructType(
    [
        StructField("snapshot_ts", TimestampType(), False),
        StructField("n_read", LongType(), False),
        StructField("n_stored", LongType(), False),
    ]
)

STATES = StructType(
    [
        StructField("snapshot_ts", TimestampType()),
        StructField("station_id", StringType()),
        StructField("bikes", IntegerType()),
        StructField("bikes_mechanical", IntegerType()),
        StructField("bikes_electric", IntegerType()),
        StructField("docks", IntegerType()),
        StructField("installed", BooleanType()),
        StructField("accepts_rentals", BooleanType()),
        StructField("accepts_returns", BooleanType()),
        StructField("last_reported", TimestampType()),
        StructField("active_slots", IntegerType()),
        StructField("in_service", BooleanType()),
        StructField("is_operating", BooleanType()),
        StructField("is_empty", BooleanType()),
        StructField("is_full", BooleanType()),
        StructField("is_outage", BooleanType()),
    ]
)
