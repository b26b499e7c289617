"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("order_lines", "landing_files", "forecast_log", "forecast_settings")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v, places: int):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        r = round(v, places) + 0.0
        return ("f", r)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x, places) for x in v))
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return ("s", str(v))


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()], df.columns


def assert_same_rows(spark_df, tables_dir: str, sql: str, places: int = 6):
    s_rows, s_cols = rows_of_spark(spark_df)
    d_rows, d_cols = duck(tables_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    # Rows are ordered by values rounded to ``places``; floats are then compared with a
    # tolerance for last-digit differences from summation order.
    a = sorted(((tuple(_norm(v, places) for v in r), r) for r in s_rows), key=lambda p: p[0])
    b = sorted(((tuple(_norm(v, places) for v in r), r) for r in d_rows), key=lambda p: p[0])
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for (x, xr), (y, yr) in zip(a, b):
        if x == y:
            continue
        for u, v, ur, vr in zip(x, y, xr, yr):
            if u != v:
                assert u[0] == v[0] == "f" and math.isclose(float(ur), float(vr), rel_tol=1e-9, abs_tol=1e-9), (xr, yr)
