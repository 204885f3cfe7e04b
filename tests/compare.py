"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["bid_requests", "unlabeled_requests", "request_log_lines", "model_runs", "holdout_scores"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def rows_of_spark(df, digits: int):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int):
    return [tuple(norm(x, digits) for x in r) for r in con.sql(sql).fetchall()]


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 9) -> None:
    """Same multiset of rows, floats compared at ``digits`` significant digits."""
    left = sorted(rows_of_spark(spark_df, digits), key=repr)
    right = sorted(rows_of_duck(duck(tables_dir), sql, digits), key=repr)
    assert len(left) == len(right), f"{len(left)} Spark rows vs {len(right)} DuckDB rows"
    for a, b in zip(left, right):
        assert a == b, f"first difference: {a} != {b}"
