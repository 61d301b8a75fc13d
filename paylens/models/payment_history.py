"""Training features from a customer's payment history, as it stood just before
each payment, so that nothing later leaks into a model.

Every feature is a sum over what happened strictly before a payment.  A customer's
history is split by day: sums within the day, plus those of all days before, which
have one row per customer and day.  So one customer or one order with very many
payments spreads over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import fraud_verdict, status_flag, verdict_boolean_strict, wall_clock_utc
from paylens.operators.followup import DAY_SECONDS, distinct_payments
from paylens.operators.skew import salted_join
from paylens.operators.versions import current_orders
from paylens.workspace import saved

SUMS = ["attempts", "refused", "active_orders"]


def customer_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Dated payments of current orders with a customer, re-deliveries counted once."""
    owners = current_orders(orders).where(F.col(S.CUSTOMER_ID).isNotNull()).select(
        F.col(S.ORDER_ID).alias("order_id"), F.col(S.CUSTOMER_ID).alias("customer_id")
    )
    attempts = distinct_payments(payments).where(F.col(S.PROCESSED_AT).isNotNull()).select(
        F.col(S.PAYMENT_ORDER_ID).alias("order_id"),
        F.col(S.PAYMENT_METHOD).alias("payment_method"),
        wall_clock_utc(F.col(S.PROCESSED_AT)).alias("processed_at"),
        status_flag(F.col(S.STATUS)).alias("status"),
        verdict_boolean_strict(fraud_verdict(F.col(S.FRAUD_ASSESSMENT))).alias("fraud"),
    )
    return salted_join(attempts, owners, "order_id").withColumn("at", F.unix_seconds("processed_at"))


def active_orders(attempts: DataFrame) -> DataFrame:
    """Changes (customer_id, at, active_orders) in the number of a customer's orders
    with a payment in the last 24 hours.

    Payments of one day are never further apart than that, so an order becomes active
    only with the first one of a day, and stops a day after a last one."""
    days = attempts.groupBy("customer_id", "order_id", F.floor(F.col("at") / DAY_SECONDS).alias("day")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    by_day = Window.partitionBy("customer_id", "order_id").orderBy("day")
    before, after = F.lag("last").over(by_day), F.lead("first").over(by_day)
    starts = F.when(before.isNull() | (F.col("first") > before + DAY_SECONDS), F.struct(F.col("first").alias("at"), F.lit(1).alias("change")))
    stops = F.when(after.isNull() | (after > F.col("last") + DAY_SECONDS), F.struct((F.col("last") + DAY_SECONDS).alias("at"), F.lit(-1).alias("change")))
    changes = days.select("customer_id", F.array_compact(F.array(starts, stops)).alias("changes"))
    return changes.select("customer_id", F.inline("changes")).withColumnRenamed("change", "active_orders")


def payment_history_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment with its customer's history strictly before it: attempts,
    refusals, orders tried in the last 24 hours and seconds since the last attempt
    (NULL without one).  Payments of the same second don't count for each other."""
    # Read three times below.
    attempts = saved(customer_payments(orders, payments), "customer-payments")
    none = F.lit(0)
    tried = attempts.select(
        "customer_id", "at", F.lit(1).alias("attempts"), F.coalesce(~F.col("status"), F.lit(False)).cast("int").alias("refused"), none.alias("active_orders")
    )
    changed = active_orders(attempts).select("customer_id", "at", none.alias("attempts"), none.alias("refused"), "active_orders")
    moments = tried.unionByName(changed).groupBy("customer_id", "at").agg(*[F.sum(name).alias(name) for name in SUMS])
    moments = moments.withColumn("day", F.floor(F.col("at") / DAY_SECONDS)).withColumn("tried_at", F.when(F.col("attempts") > 0, F.col("at")))

    earlier = (Window.unboundedPreceding, -1)
    all_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(*earlier)
    this_day = Window.partitionBy("customer_id", "day").orderBy("at").rowsBetween(*earlier)
    days = moments.groupBy("customer_id", "day").agg(*[F.sum(name).alias(name) for name in SUMS], F.max("tried_at").alias("tried_at"))
    days = days.select(
        "customer_id", "day", *[F.sum(name).over(all_days).alias(f"{name}_on_days") for name in SUMS], F.max("tried_at").over(all_days).alias("last_on_days")
    )
    within = moments.select("customer_id", "day", "at", *[F.sum(name).over(this_day).alias(name) for name in SUMS], F.max("tried_at").over(this_day).alias("last"))
    sums = [(F.coalesce(name, none) + F.coalesce(f"{name}_on_days", none)).alias(name) for name in SUMS]
    before = within.join(days, ["customer_id", "day"]).select("customer_id", "at", *sums, F.coalesce("last", "last_on_days").alias("last"))
    return attempts.join(before, ["customer_id", "at"]).select(
        *("customer_id", "order_id", "payment_method", "processed_at", "status", "fraud"),
        F.col("attempts").alias("attempts_before"),
        F.col("refused").alias("refused_before"),
        F.col("active_orders").alias("orders_24h"),
        (F.col("at") - F.col("last")).alias("seconds_since_last"),
    )
