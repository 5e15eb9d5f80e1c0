"""Comparing a Spark result with the same query run on DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("venues", "catalog", "quotes", "price_lines", "forecasts", "train_log", "sector_quotes", "sector_catalog")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, (pd.Timestamp, datetime.date)):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, tol) for x, y in zip(a, b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-6):
    """Same rows (matched by key), same columns, values equal within tol."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    e = {tuple(_norm(r[k]) for k in key): r for _, r in expected.iterrows()}
    assert len(g) == len(got), "key not unique in result"
    missing = set(e) - set(g)
    assert not missing, f"rows missing: {list(missing)[:5]}"
    for k, er in e.items():
        gr = g[k]
        for c in expected.columns:
            a, b = _norm(gr[c]), _norm(er[c])
            assert _close(a, b, tol), f"{k} {c}: {a!r} != {b!r}"
