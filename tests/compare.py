"""Helpers to compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("match_records", "season_files", "audit_records")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    import datetime

    import numpy as np

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits)
    if isinstance(v, str):
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in list(v))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns, digits: int) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, con, sql: str, digits: int = 6, ignore=("_stage", "_processed_date")):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = [c for c in got.columns if c not in ignore]
    assert [c for c in want.columns if c not in ignore] == cols, (list(want.columns), cols)
    g = sorted(rows_of(got, cols, digits), key=_key)
    w = sorted(rows_of(want, cols, digits), key=_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
