"""Helpers that compare Spark results with DuckDB results or Python brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("tickers", "api_responses", "topic_messages", "landed_quotes", "quote_history",
          "stream_offsets", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x) if isinstance(x, float) else (2, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9):
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    exact_a = Counter(tuple(x for x in r if not isinstance(x, float)) for r in actual)
    exact_e = Counter(tuple(x for x in r if not isinstance(x, float)) for r in expected)
    if exact_a != exact_e:
        missing = list((exact_e - exact_a).elements())[:5]
        extra = list((exact_a - exact_e).elements())[:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"
