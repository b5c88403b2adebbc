"""Comparing a Spark result with the DuckDB statement that states it."""

from __future__ import annotations

import math
import os

import duckdb

HR_TABLES = ["employees", "attendance", "salary", "leaves", "holidays", "pay_components"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (``sf0.01``, ``odd``...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in HR_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = sorted(rows_of_spark(spark_df), key=repr)
    want = sorted(rows_of_duck(con, sql), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
