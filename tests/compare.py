"""Helpers to compare a Spark result with rows from DuckDB, order-free."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A connection with every Parquet table of the folder as a view of its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        table, kind = os.path.splitext(name)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, (dt.datetime, dt.date, str, bool, int)):
        return v
    return v


def rows(values) -> list:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    got = rows(tuple(r) for r in spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
