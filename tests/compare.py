"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("trip_rows", "deliveries", "warehouse_trips", "weekly_area_counts", "load_runs", "areas")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float | decimal.Decimal):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def sql_rows(base_dir: str, sql: str, columns) -> Counter:
    con = duck(base_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)


def assert_same(df, base_dir: str, sql: str, columns=None):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = sql_rows(base_dir, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
