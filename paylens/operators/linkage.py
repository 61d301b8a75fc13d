"""How orders and payments refer to each other.

Payments name their order by id text.  These jobs find payments whose id
matches no order (telling formatting slips from unknown ids), orders that
never saw a payment, and customers tied together by reused order ids.
Existence tests are semi and anti joins on distinct id sets, so they shuffle
one row per id, never one row per payment attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import wall_clock_utc
from paylens.operators.components import connected_components
from paylens.operators.skew import salted_join
from paylens.workspace import cut_lineage


def loose_id(c: Column) -> Column:
    """Id text with outer white space and then leading zeros removed."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"^0+", "")


def orphan_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose id equals no order id, with a reason: ``null_id``,
    ``format_mismatch`` (equal after trimming and dropping leading zeros) or
    ``unknown``.

    The reason is found once per order id; whole payments are shuffled only to meet it."""
    order_ids = orders.select(F.col(S.ORDER_ID).alias("k")).where(F.col("k").isNotNull()).distinct()
    keyed = payments.withColumn("k", F.col(S.PAYMENT_ORDER_ID))
    unmatched = keyed.select("k").where(F.col("k").isNotNull()).distinct().join(order_ids, "k", "left_anti")
    loose_ids = order_ids.select(loose_id(F.col("k")).alias("loose")).distinct().withColumn("hit", F.lit(True))
    reason = F.when(F.col("hit"), F.lit("format_mismatch")).otherwise(F.lit("unknown")).alias("reason")
    reasons = unmatched.withColumn("loose", loose_id(F.col("k"))).join(loose_ids, "loose", "left").select("k", reason)
    columns = [*S.PAYMENT_FEED_COLUMNS, S.SOURCE_FILE]
    without_id = payments.where(F.col(S.PAYMENT_ORDER_ID).isNull()).select(*columns, F.lit("null_id").alias("reason"))
    named = keyed.where(F.col("k").isNotNull())
    return salted_join(named, reasons, "k").select(*columns, "reason").union(without_id)


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order ids no payment names exactly, with their row count and earliest
    creation time."""
    paid = payments.select(F.col(S.PAYMENT_ORDER_ID).alias(S.ORDER_ID)).where(F.col(S.ORDER_ID).isNotNull()).distinct()
    per_order = (
        orders.where(F.col(S.ORDER_ID).isNotNull())
        .groupBy(S.ORDER_ID)
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.min(wall_clock_utc(F.col(S.CREATED_AT))).alias("first_created"),
        )
    )
    return per_order.join(paid, S.ORDER_ID, "left_anti")


def collision_components(orders: DataFrame) -> DataFrame:
    """Customers linked through order ids that occur with more than one
    customer, grouped into connected components.

    Each shared order id contributes a star (its smallest customer linked to
    each other customer), never all pairs."""
    pairs = (
        orders.where(F.col(S.ORDER_ID).isNotNull() & F.col(S.CUSTOMER_ID).isNotNull())
        .select(S.ORDER_ID, S.CUSTOMER_ID)
        .distinct()
    )
    shared = (
        pairs.groupBy(S.ORDER_ID)
        .agg(F.min(S.CUSTOMER_ID).alias("hub"), F.count(F.lit(1)).alias("customers"))
        .where(F.col("customers") >= 2)
    )
    star = pairs.join(shared.select(S.ORDER_ID, "hub"), S.ORDER_ID).where(F.col(S.CUSTOMER_ID) != F.col("hub"))
    edges = star.select(F.col("hub").alias("a"), F.col(S.CUSTOMER_ID).alias("b"))
    labels = cut_lineage(connected_components(edges).withColumnRenamed("component", "label"))

    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    link_counts = (
        shared.join(labels, shared["hub"] == labels["node"]).groupBy("label").agg(F.count(F.lit(1)).alias("links"))
    )
    return labels.join(sizes, "label").join(link_counts, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("component_id"), "size", "links"
    )
