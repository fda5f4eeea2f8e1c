"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(f"{base}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v if not (isinstance(v, float) and math.isnan(v)) else None) for v in rec))
    return sorted(out, key=repr)


def assert_same(result, base: str, sql: str) -> None:
    """The Spark DataFrame ``result`` and ``sql`` over ``base`` hold the same multiset of rows."""
    got = result.toPandas()
    want = duck(base, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    mismatch = [(a, b) for a, b in zip(g, w) if a != b]
    assert not mismatch, mismatch[:5]
