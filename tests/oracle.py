"""Compare a job's DataFrame with its SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from stockroom.plans import result_sql
from stockroom.sources.bronze import BRONZE_TABLES, FEED_LINES


def duck_rows(name: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in (*BRONZE_TABLES, FEED_LINES):
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(result_sql(name))
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("v", v)


def _key(row):
    return tuple((0,) if v is None else (1, _norm(v)) for v in row)


def assert_same(df, name: str, root: str, ordered: bool = False):
    cols, expected = duck_rows(name, root)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(cols), (df.columns, cols)
    left = [_key(r) for r in got]
    right = [_key(r) for r in expected]
    if not ordered:
        left, right = sorted(left), sorted(right)
    assert len(left) == len(right), (len(left), len(right))
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
