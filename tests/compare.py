"""Comparing a Spark result with rows computed another way, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "ods_sales_orders",
    "ods_customer",
    "dim_date_df",
    "dw_order_by_day",
    "ods_customer_places",
    "ods_sales_line_changes",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each stored table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def sql_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(tables_dir)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = result.fetchall()
    index = [names.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in rows]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, decimal.Decimal):
        return (2, float(v))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (3, v.isoformat())
    return (4, str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets; numbers equal within ``rel`` relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(tuple(_norm(v) for v in r) for r in got)
    w = sorted(tuple(_norm(v) for v in r) for r in want)
    for i, (a, b) in enumerate(zip(g, w)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n got  {a}\n want {b}")
