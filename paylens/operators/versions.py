"""Order versions: corrections, reused ids and the current row per order.

An order id can arrive more than once: exact repeats, corrections landing in
a later file, or an unrelated order reusing the id.  The current row of an
id is the one from its most recent landing file.  Choosing it is an
aggregation (the maximum of a struct whose first field is the landing file),
so Spark combines partial maxima before the shuffle and a hot id never
gathers its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import schemas as S

DATA_COLUMNS = [S.PRODUCT, S.UNIT_PRICE, S.QUANTITY, S.CREATED_AT, S.STATE, S.CUSTOMER_ID]


def _latest(rows: DataFrame, priority: list[str]) -> DataFrame:
    """Per order id, the row with the greatest (priority..., data columns...)
    in byte order with NULL lowest, plus its distinct version count."""
    best = F.max(F.struct(*[F.col(c) for c in priority], *[F.col(c) for c in DATA_COLUMNS])).alias("best")
    return rows.groupBy(S.ORDER_ID).agg(best, F.count(F.lit(1)).alias("versions"))


def order_latest_version(orders: DataFrame) -> DataFrame:
    """One current row per non-NULL order id: its rows from the greatest
    source_file, ties broken by the greatest data tuple; ``versions`` counts
    the id's distinct rows over the seven data columns."""
    distinct_versions = (
        orders.where(F.col(S.ORDER_ID).isNotNull())
        .groupBy(S.ORDER_ID, *DATA_COLUMNS)
        .agg(F.max(S.SOURCE_FILE).alias(S.SOURCE_FILE))
    )
    latest = _latest(distinct_versions, [S.SOURCE_FILE])
    return latest.select(
        S.ORDER_ID, *[F.col(f"best.{c}").alias(c) for c in DATA_COLUMNS], F.col(f"best.{S.SOURCE_FILE}"), "versions"
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """The current row per order id, without the version count, which would
    take a shuffle of its own."""
    latest = _latest(orders.where(F.col(S.ORDER_ID).isNotNull()), [S.SOURCE_FILE])
    return latest.select(S.ORDER_ID, *[F.col(f"best.{c}").alias(c) for c in DATA_COLUMNS], F.col(f"best.{S.SOURCE_FILE}"))


def conflicting_order_versions(orders: DataFrame) -> DataFrame:
    """Order ids arriving with two or more distinct contents, with their row
    count and the first and last landing file in byte order."""
    per_version = (
        orders.where(F.col(S.ORDER_ID).isNotNull())
        .groupBy(S.ORDER_ID, *DATA_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(S.SOURCE_FILE).alias("first_file"),
            F.max(S.SOURCE_FILE).alias("last_file"),
        )
    )
    return (
        per_version.groupBy(S.ORDER_ID)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("rows").alias("rows"),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
        )
        .where(F.col("versions") >= 2)
    )


def upsert_orders(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a parsed landing batch into the current orders table.

    ``current`` has one row per order id (the feed columns and
    ``source_file``); ``batch`` holds parsed lines with ``source_file`` and
    ``line_number``.  An id present in the batch takes its batch row with the
    greatest (source_file, line_number), whole; other ids keep their row.
    Merging the same batch again changes nothing."""
    rank = [F.lit(0).alias("from_batch"), F.lit("").alias("f"), F.lit(0).cast("bigint").alias("n")]
    cur = current.select(*rank, *S.ORDER_FEED_COLUMNS, S.SOURCE_FILE)
    new = batch.where(F.col(S.ORDER_ID).isNotNull()).select(
        F.lit(1).alias("from_batch"),
        F.col(S.SOURCE_FILE).alias("f"),
        F.col(S.LINE_NUMBER).alias("n"),
        *S.ORDER_FEED_COLUMNS,
        S.SOURCE_FILE,
    )
    payload = [c for c in S.ORDER_FEED_COLUMNS if c != S.ORDER_ID] + [S.SOURCE_FILE]
    chosen = (
        cur.unionByName(new)
        .groupBy(S.ORDER_ID)
        .agg(F.max(F.struct("from_batch", "f", "n", *payload)).alias("best"))
    )
    return chosen.select(S.ORDER_ID, *[F.col(f"best.{c}").alias(c) for c in payload])
