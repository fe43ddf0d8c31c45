"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("price_bars", "screener_responses", "profile_responses", "listing_pages", "news_store")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, key: list[str] | None = None, rel: float = 1e-9):
    names, expected = duckdb_rows(sql, data_dir)
    cols = spark_df.columns
    assert set(names) == set(cols), (names, cols)
    idx = [names.index(c) for c in cols]
    expected = [tuple(_norm(r[i]) for i in idx) for r in expected]
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if key:
        kidx = [cols.index(k) for k in key]
        actual.sort(key=lambda r: _sort_key([r[i] for i in kidx]))
        expected.sort(key=lambda r: _sort_key([r[i] for i in kidx]))
    else:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, rel) for x, y in zip(a, e)), (a, e)
