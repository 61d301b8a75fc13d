"""What became of orders after their payments: refused orders to follow up,
balances still owed, customers who came back, and refusals that the report
misses because of untidy text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import (
    amount_value,
    fraud_verdict,
    money,
    order_total,
    quantity,
    status_flag,
    utc_date,
    verdict_boolean,
    verdict_boolean_strict,
    wall_clock_utc,
)
from paylens.operators import report
from paylens.operators.linkage import loose_id
from paylens.operators.skew import salted_join
from paylens.operators.versions import current_orders

DAY_SECONDS = 86400


def outcome_per_order(payments: DataFrame) -> DataFrame:
    """Per order id that a payment names: whether one was approved, how many were
    refused although legitimate, and the latest time of those.

    The counts combine within each task, so an order with very many attempts
    costs no more than others."""
    refused = F.coalesce(report.qualifies(), F.lit(False))
    flagged = payments.select(
        F.col(S.PAYMENT_ORDER_ID).alias(S.C_ORDER_ID),
        status_flag(F.col(S.STATUS)).alias(S.C_PAYMENT_STATUS),
        fraud_verdict(F.col(S.FRAUD_ASSESSMENT)).alias(S.C_FRAUD_FLAG),
        wall_clock_utc(F.col(S.PROCESSED_AT)).alias("processed_at"),
    ).where("order_id is not null")
    return flagged.groupBy(S.C_ORDER_ID).agg(
        F.max(F.coalesce(S.C_PAYMENT_STATUS, F.lit(False))).alias("approved"),
        F.count_if(refused).alias("refusals"),
        F.max(F.when(refused, F.col("processed_at"))).alias("last_refused_at"),
    )


def lost_sales(orders: DataFrame, payments: DataFrame, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """Current orders of ``year`` that were refused although legitimate and never
    got an approved payment, for customer service to follow up."""
    placed = report.year_orders(current_orders(orders), year, S.CUSTOMER_ID, S.PRODUCT)
    lost = outcome_per_order(payments).where("refusals > 0 and not approved")
    return placed.join(lost, S.C_ORDER_ID).select(
        S.C_ORDER_ID,
        F.col(S.CUSTOMER_ID).alias("customer_id"),
        F.col(S.PRODUCT).alias("product"),
        S.C_STATE,
        S.C_ORDER_TOTAL,
        S.C_ORDER_DATE,
        "refusals",
        "last_refused_at",
    )


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments without re-deliveries: rows that agree in all six fields are one.
    A NULL assessment differs from one whose fields are NULL."""
    return payments.select(*S.PAYMENT_FEED_COLUMNS).distinct()


def order_settlement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every current order against its approved payments: how many there are, how
    many have no readable amount, what they sum to and what is still owed (below
    zero: paid too much; NULL without an order total)."""
    approved = distinct_payments(payments.where(status_flag(F.col(S.STATUS)))).select(
        F.col(S.PAYMENT_ORDER_ID).alias("order_id"), amount_value(F.col(S.PAYMENT_AMOUNT)).alias("amount")
    )
    settled = approved.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("approved"),
        F.count_if(F.col("amount").isNull()).alias("unreadable"),
        F.sum("amount").cast(S.MONEY_SUM).alias("paid"),
    )
    total = order_total(money(F.col(S.UNIT_PRICE)), quantity(F.col(S.QUANTITY)))
    owed = current_orders(orders).select(F.col(S.ORDER_ID).alias("order_id"), total.alias("order_total"))
    paid = F.coalesce("paid", F.lit(0).cast(S.MONEY_SUM))
    return owed.join(settled, "order_id", "left").select(
        "order_id",
        "order_total",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("approved", "unreadable")],
        paid.alias("paid"),
        (F.col("order_total") - paid).cast("decimal(23,2)").alias("balance"),
    )


def next_order_times(orders: DataFrame) -> DataFrame:
    """``orders`` (customer_id, created_at and more) with ``next_at``, the
    customer's next strictly later creation time.

    A customer's orders are split by day, so that one with very many of them
    spreads over many tasks.  The last of a day look at the first order of the
    customer's next day; those are one row per customer and day."""
    split = orders.withColumn("day", utc_date(F.col("created_at")))
    backwards = Window.partitionBy("customer_id", "day").orderBy(F.unix_seconds("created_at").desc())
    later = F.min("created_at").over(backwards.rangeBetween(Window.unboundedPreceding, -1))
    days = split.groupBy("customer_id", "day").agg(F.min("created_at").alias("first_at"))
    following = F.lead("first_at").over(Window.partitionBy("customer_id").orderBy("day"))
    ahead = days.select("customer_id", "day", following.alias("following_at"))
    found = split.withColumn("later_at", later).join(ahead, ["customer_id", "day"])
    return found.withColumn("next_at", F.coalesce("later_at", "following_at")).drop("day", "later_at", "following_at")


def repeat_purchases(orders: DataFrame, payments: DataFrame, days: int = 90) -> DataFrame:
    """Per payment outcome (``approved``, ``refused_legitimate`` or ``other``): the
    current orders that can be followed up for ``days``, and how many of them saw
    the same customer order again within that time."""
    current = current_orders(orders).select(
        F.col(S.ORDER_ID).alias("order_id"),
        F.col(S.CUSTOMER_ID).alias("customer_id"),
        wall_clock_utc(F.col(S.CREATED_AT)).alias("created_at"),
    )
    placed = current.where("customer_id is not null and created_at is not null")
    latest = placed.agg(F.max(F.unix_seconds("created_at"))).scalar()
    window = days * DAY_SECONDS
    followed = next_order_times(placed).where(F.unix_seconds("created_at") <= latest - window)
    outcome = (
        F.when(F.col("approved"), F.lit("approved"))
        .when(F.col("refusals") > 0, F.lit("refused_legitimate"))
        .otherwise(F.lit("other"))
    )
    returned = F.unix_seconds("next_at") - F.unix_seconds("created_at") <= window
    told = followed.join(outcome_per_order(payments), "order_id", "left")
    counted = told.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("orders"), F.count_if(returned).alias("returned"))
    return counted.withColumn("return_rate", F.col("returned") / F.col("orders"))


def matched_id(c: Column) -> Column:
    """An order id with outer white space and leading zeros removed; NULL if
    nothing is left."""
    return F.nullif(loose_id(c), F.lit(""))


def missed_by_formatting(orders: DataFrame, payments: DataFrame, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """Pairs that belong in the refused-but-legitimate report of ``year`` but for
    an untidy order id or payment status, with the causes."""
    placed = report.year_orders(orders, year).withColumn("k", matched_id(F.col(S.C_ORDER_ID))).where("k is not null")
    refused = payments.select(
        matched_id(F.col(S.PAYMENT_ORDER_ID)).alias("k"),
        F.col(S.PAYMENT_METHOD).alias(S.C_PAYMENT_METHOD),
        F.col(S.PAYMENT_ORDER_ID).alias("raw_payment_id"),
        F.col(S.STATUS).alias("raw_status"),
        verdict_boolean_strict(fraud_verdict(F.col(S.FRAUD_ASSESSMENT))).alias("fraud"),
    ).where((verdict_boolean(F.col("raw_status")) == F.lit(False)) & ~F.col("fraud") & F.col("k").isNotNull())
    causes = F.array_compact(
        F.array(
            F.when(F.col("raw_payment_id") != F.col(S.C_ORDER_ID), F.lit("order_id")),
            F.when(F.coalesce(status_flag(F.col("raw_status")), F.lit(True)), F.lit("status")),
        )
    )
    pairs = salted_join(refused, placed, "k").withColumn("causes", causes).where(F.size("causes") > 0)
    return pairs.select(*S.REPORT_COLUMNS, "raw_payment_id", "raw_status", "causes")


def refusal_reasons(payments: DataFrame) -> DataFrame:
    """Refusals per issuer response code: all, those judged legitimate, the
    distinct orders and the share of all refusals.

    Codes are trimmed and in upper case, an empty one is NULL.  Orders are
    counted in two steps, the first of which combines an order's refusals."""
    code = F.nullif(F.upper(F.trim(S.RESPONSE_CODE)), F.lit(""))
    refused = payments.where(~status_flag(F.col(S.STATUS))).select(
        code.alias("response_code"),
        F.col(S.PAYMENT_ORDER_ID).alias("order_id"),
        F.coalesce(~verdict_boolean(fraud_verdict(F.col(S.FRAUD_ASSESSMENT))), F.lit(False)).alias("legitimate"),
    )
    per_order = refused.groupBy("response_code", "order_id").agg(
        F.count(F.lit(1)).alias("refusals"), F.count_if("legitimate").alias("legit_refusals")
    )
    per_code = per_order.groupBy("response_code").agg(
        F.sum("refusals").alias("refusals"),
        F.sum("legit_refusals").alias("legit_refusals"),
        F.count("order_id").alias("orders"),
    )
    # One row per code, so the sum over all of them is small.
    overall = F.sum("refusals").over(Window.partitionBy(F.lit(1)))
    return per_code.withColumn("share", F.col("refusals") / overall)
