"""Helpers to compare Spark results with DuckDB results or Python models."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LEDGER_TABLES = [
    "event_add_object", "event_add_set_object", "event_add_set", "mirror_add_set_object",
    "last_batch_processing_time", "dataset_records", "chain_receipts", "match_criteria", "set_names",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LEDGER_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff_rows(spark_result, duck_result) -> str:
    """Empty string when both results hold the same multiset of rows (columns matched by name)."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if sorted(s_cols) != sorted(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    idx = [d_cols.index(c) for c in s_cols]
    a = Counter(tuple(norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(norm(r[i]) for i in idx) for r in d_rows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return f"{sum(a.values())} vs {sum(b.values())} rows; only spark: {only_s}; only duckdb: {only_d}"
