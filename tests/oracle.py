"""Comparing Spark results with DuckDB DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "paylens" / "operators" / "sql"
FEED_TABLES = ["order_rows", "payment_rows", "payment_response_rows", "order_csv_lines", "payment_json_lines"]


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in FEED_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def compare(spark_df, tables_dir: str, sql: str):
    """Return (missing, unexpected) row counters; both empty when equal."""
    got = normalise(spark_df.collect())
    want = normalise(duckdb_rows(tables_dir, sql))
    return want - got, got - want
