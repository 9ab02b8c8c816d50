"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("activity_batch1", "activity_batch2", "app_categories", "activity_csv_lines")


def plain(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def bag(rows) -> Counter:
    return Counter(tuple(plain(v) for v in r) for r in rows)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def spark_rows(df) -> Counter:
    return bag(df.collect())


def same_rows(got: Counter, want: Counter) -> bool:
    """Equal multisets of rows, doubles compared with a relative tolerance
    (sums over differently partitioned rows may differ in the last bits)."""
    if got == want:
        return True
    a = sorted(got.elements(), key=_sort_key)
    b = sorted(want.elements(), key=_sort_key)
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))


def assert_same(got: Counter, want: Counter) -> None:
    if not same_rows(got, want):
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; "
                             f"only in Spark: {extra}; only in DuckDB: {missing}")
