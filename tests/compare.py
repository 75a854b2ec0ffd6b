"""Comparing Spark results with the same results stated in DuckDB SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, digits: int = 9):
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 9, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    res = con.sql(sql)
    want = res.fetchall()
    assert list(spark_df.columns) == [c for c in res.columns], (spark_df.columns, res.columns)
    if ordered:
        g = [tuple(norm(x, digits) for x in r) for r in got]
        w = [tuple(norm(x, digits) for x in r) for r in want]
    else:
        g, w = rows_of(got, digits), rows_of(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    if g != w:
        diff = [(a, b) for a, b in zip(g, w) if a != b][:3]
        raise AssertionError(f"rows differ, e.g. {diff}")
