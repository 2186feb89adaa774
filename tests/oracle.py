"""Compare a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, 0.0)
        return (2, float(f"{value:.6g}"))
    if isinstance(value, bool):
        return (2, int(value))
    if isinstance(value, int):
        return (2, value)
    if isinstance(value, tuple):
        return (3, tuple(_sort_key(v) for v in value))
    return (4, str(value))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [normalise(r) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [normalise(r) for r in con.execute(sql).fetchall()]


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> str | None:
    """None when both multisets of rows agree; otherwise a short description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"{x} != {y}" for x, y in bad[:limit])
    return None
