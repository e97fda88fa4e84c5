"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each Parquet table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.12g}"))
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", value.astimezone(dt.timezone.utc).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
