"""Loading the feed tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_ROWS = "order_rows"
PAYMENT_ROWS = "payment_rows"
PAYMENT_RESPONSE_ROWS = "payment_response_rows"
ORDER_CSV_LINES = "order_csv_lines"
PAYMENT_JSON_LINES = "payment_json_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, ORDER_ROWS)


def payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, PAYMENT_ROWS)


def payment_response_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, PAYMENT_RESPONSE_ROWS)


def order_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, ORDER_CSV_LINES)


def payment_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, PAYMENT_JSON_LINES)
