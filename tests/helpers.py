"""Comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import math
import os
import datetime as dt

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "rating_feed", "movie_updates"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9, ordered: bool = False):
    """Same column names and the same multiset (or sequence) of rows."""
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    cols = list(got.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    g, e = _rows(got, cols), _rows(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        # Sort on keys made stable against float noise: round floats first.
        def k(r):
            return _sort_key(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
        g, e = sorted(g, key=k), sorted(e, key=k)
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, tol), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
