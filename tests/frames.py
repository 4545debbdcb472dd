"""Helpers to compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCES = ["train", "members", "payment_transactions", "user_logs", "score_requests"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_views(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table under ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _key(row: tuple):
    return tuple(
        (x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row
    )


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_cell(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_cell(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert equal column names and equal multisets of rows (floats within tolerance)."""
    cols, right = duck_rows(con, sql)
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    left = sorted(spark_rows(spark_df), key=_key)
    right = sorted(right, key=_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert _close(a, b, rel, abs_), (a, b)


def assert_same_frames(left_df, right_df, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert two Spark results hold the same rows (floats within tolerance), in any order."""
    assert list(left_df.columns) == list(right_df.columns)
    left = sorted(spark_rows(left_df), key=_key)
    right = sorted(spark_rows(right_df), key=_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert _close(a, b, rel, abs_), (a, b)
