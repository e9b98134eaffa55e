"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ["status_rows", "station_info", "status_payloads", "info_payloads"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, normalise(rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both results hold the same rows under the same column names."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows == d_rows:
        return None
    s_set, d_set = set(s_rows), set(d_rows)
    only_s = [r for r in s_rows if r not in d_set][:limit]
    only_d = [r for r in d_rows if r not in s_set][:limit]
    return (f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}")
