"""Merging landing batches into the feed tables, and quarantining bad rows.

Landing batches arrive as tables of raw lines.  The orders batch is merged
by order id (the newest line of an id wins, whole); the payments batch only
inserts payments the table does not hold yet, so a rerun adds nothing.  The
quarantine jobs split a feed into clean and quarantined rows in one pass,
writing both halves as partitions of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.operators import quality, versions
from paylens.sources.landing import parse_order_lines, parse_payment_lines
from paylens.workspace import path_exists

ORDERS_TABLE_SCHEMA = ", ".join(f"{c} string" for c in S.ORDER_FEED_COLUMNS + [S.SOURCE_FILE])
PAYMENTS_TABLE_SCHEMA = (
    "avaliacao_fraude struct<fraude:string,score:string>, data_processamento string, forma_pagamento string, "
    "id_pedido string, status string, valor_pagamento string, source_file string"
)

# How many files of a partitioned table a task may write side by side.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def upsert_orders_batch(spark: SparkSession, current: DataFrame, batch_lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge the order lines of ``batch_lines`` into ``current`` (one row per
    order id with its ``source_file``) and write the merged table to
    ``out_dir``, which must not be one of the inputs."""
    merged = versions.upsert_orders(current, parse_order_lines(batch_lines))
    merged.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(ORDERS_TABLE_SCHEMA).parquet(out_dir)


def _payment_key(df: DataFrame):
    return F.struct(*[F.col(c) for c in S.PAYMENT_FEED_COLUMNS])


def new_payments(existing: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Distinct valid payments of a landing batch that ``existing`` does not
    hold, compared over the six payment fields (NULL equal to NULL, a NULL
    assessment differing from one of NULL fields), each with the landing
    file of its first line."""
    parsed = parse_payment_lines(batch_lines).where("valid_json")
    first = parsed.groupBy(_payment_key(parsed).alias("k")).agg(
        F.min(F.struct(S.SOURCE_FILE, S.LINE_NUMBER)).alias("first")
    )
    # Distinct first: copies of a payment combine within each task before the
    # shuffle, so a large group of identical rows never meets one task whole.
    held = existing.select(_payment_key(existing).alias("k")).distinct()
    fresh = first.join(held, "k", "left_anti")
    return fresh.select(*[F.col(f"k.{c}").alias(c) for c in S.PAYMENT_FEED_COLUMNS], F.col(f"first.{S.SOURCE_FILE}"))


def insert_payments_batch(spark: SparkSession, target: DataFrame, batch_lines: DataFrame, table_dir: str) -> DataFrame:
    """Append to the table in ``table_dir`` the batch payments that it does not
    hold, and return it.  The first run fills it with the rows of ``target``.
    If that stopped halfway, the next run refuses the folder: name a new one."""
    if not path_exists(spark, f"{table_dir}/_SUCCESS"):
        target.write.parquet(table_dir)
    merged = spark.read.schema(PAYMENTS_TABLE_SCHEMA).parquet(table_dir)
    new_payments(merged, batch_lines).write.mode("append").parquet(table_dir)
    return spark.read.schema(PAYMENTS_TABLE_SCHEMA).parquet(table_dir).select(*target.columns)


def quarantine(spark: SparkSession, labelled: DataFrame, out_dir: str) -> DataFrame:
    """Write rows labelled with ``reasons`` and ``valid`` as one table whose
    ``valid=true`` partition is the clean table and ``valid=false`` the
    quarantine, and return everything written.

    Each task keeps a file open for either, so it need not sort its rows first."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "2")
    try:
        labelled.write.mode("overwrite").partitionBy("valid").parquet(out_dir)
    finally:
        spark.conf.set(OPEN_FILES, before)
    return spark.read.schema(labelled.schema).parquet(out_dir).select(*labelled.columns)


def quarantine_orders(spark: SparkSession, orders: DataFrame, out_dir: str) -> DataFrame:
    """Split the orders feed into clean and quarantined rows with reasons."""
    return quarantine(spark, quality.validate_orders(orders), out_dir)


def quarantine_payments(spark: SparkSession, payments: DataFrame, out_dir: str) -> DataFrame:
    """Split the payments feed into clean and quarantined rows with reasons."""
    return quarantine(spark, quality.validate_payments(payments), out_dir)
