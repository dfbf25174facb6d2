"""Compare a Spark result with the same question asked of DuckDB over the same Parquet tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("txn_batch", "txn_messages", "landed_events", "events", "customer")


def _norm(v):
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same(df, folder, sql):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols
    missing = Counter(d_rows) - Counter(s_rows)
    extra = Counter(s_rows) - Counter(d_rows)
    assert not missing and not extra, f"only in SQL: {list(missing)[:5]}; only in Spark: {list(extra)[:5]}"
