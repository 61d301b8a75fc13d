"""Daily runs over the stored feeds: payments by landing day, and the report
refreshed from a landing batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import landing_day
from paylens.operators import report
from paylens.operators.conform import typed_payments
from paylens.plans import landing
from paylens.plans.publish import SNAPPY
from paylens.sources import files
from paylens.workspace import child_names

DAY = "landing_day"
DAILY_PAYMENTS_SCHEMA = (
    "avaliacao_fraude struct<fraude:string,score:string>, data_processamento timestamp, forma_pagamento string, "
    f"id_pedido string, status boolean, valor_pagamento string, source_file string, {DAY} date"
)


def load_payment_days(payments: DataFrame, table_dir: str, days: Iterable[dt.date] | None = None) -> None:
    """Store the typed payments that landed on ``days`` (default: on any day), one
    folder per day, replacing just those days' folders.

    Spark replaces the folders only once all rows are written, so a run that fails
    leaves the table as it was.  A large day is written as several files.  A given day
    without rows any more gets an empty folder."""
    spark = payments.sparkSession
    rows = payments.withColumn(DAY, landing_day(F.col(S.SOURCE_FILE)))
    days = None if days is None else sorted(set(days))
    if days is not None:
        rows = rows.where(F.col(DAY).isin(days))
    typed = typed_payments(rows, S.SOURCE_FILE, DAY)
    writer = typed.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY)
    writer.option("partitionOverwriteMode", "dynamic").parquet(table_dir)
    stored = [day for day in days or [] if f"{DAY}={day}" in child_names(spark, table_dir)]
    if stored:
        filled = {row[DAY] for row in rows.select(DAY).distinct().collect()}
        for day in sorted(set(stored) - filled):
            typed.drop(DAY).limit(0).write.mode("overwrite").parquet(f"{table_dir}/{DAY}={day}")


def read_payment_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored payments of all days."""
    return spark.read.schema(DAILY_PAYMENTS_SCHEMA).option("basePath", table_dir).parquet(table_dir)


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report rows whose number of copies differs between two reports, NULL equal
    to NULL, with both numbers.

    Copies are counted within each task before they are shuffled."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = before.select(*S.REPORT_COLUMNS, one.alias("before"), none.alias("after")).unionByName(
        after.select(*S.REPORT_COLUMNS, none.alias("before"), one.alias("after"))
    )
    counted = both.groupBy(*S.REPORT_COLUMNS).agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"))
    return counted.where("copies_before <> copies_after")


def refresh_report(
    spark: SparkSession,
    orders: DataFrame,
    payments: DataFrame,
    order_lines: DataFrame,
    payment_lines: DataFrame,
    out_dir: str,
    year: int = report.DEFAULT_REPORT_YEAR,
) -> DataFrame:
    """Merge a landing batch into the current orders and the payments, publish the
    report anew and return what changed since the report before.

    ``out_dir`` gets the tables ``orders``, ``payments`` and ``report``; the next
    day's run takes the first two as its input and names another folder.  A batch
    that was merged before changes nothing."""
    merged_orders = landing.upsert_orders_batch(spark, orders, order_lines, f"{out_dir}/orders")
    merged_payments = landing.insert_payments_batch(spark, payments, payment_lines, f"{out_dir}/payments")
    published = report.refused_legitimate_report(merged_orders, merged_payments, year)
    files.write_table(published, f"{out_dir}/report", "parquet", "overwrite", SNAPPY)
    after = spark.read.schema(published.schema).parquet(f"{out_dir}/report")
    return report_changes(report.report_pairs(orders, payments, year), after)
