"""UTC time arithmetic on timestamp columns, independent of the session time zone.

Hours, dates and hour-of-day are computed from epoch microseconds, so results
do not change with ``spark.sql.session.timeZone`` and stay inside generated
code (no Python).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_epoch_micros(value) -> int:
    """Epoch microseconds of a datetime or an ISO string; naive values are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace(" UTC", "").replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_literal(value) -> Column:
    """A timestamp literal from a datetime, an ISO string (UTC) or a Column."""
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(to_epoch_micros(value)))


def micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds, as a long."""
    return micros(end) - micros(start)


def utc_hour(ts) -> Column:
    """The timestamp truncated to its UTC clock hour."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(ts) -> Column:
    """Hour of day 0-23 in UTC, as an int."""
    return F.pmod(F.floor(micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def time_bucket(ts, bucket_hours: int) -> Column:
    """Index of the fixed UTC bucket of ``bucket_hours`` hours holding ``ts``."""
    return F.floor(micros(ts) / F.lit(bucket_hours * MICROS_PER_HOUR)).cast("long")


def plus_minutes(ts, minutes: int) -> Column:
    return F.timestamp_micros(micros(ts) + F.lit(minutes * MICROS_PER_MINUTE))


def local_time(table: DataFrame, ts: str, time_zone: str) -> Column:
    """The wall-clock time of column ``ts`` in ``time_zone``, whatever the session's own zone."""
    session_zone = table.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(session_zone), F.lit(time_zone), F.col(ts).cast("timestamp_ntz"))
