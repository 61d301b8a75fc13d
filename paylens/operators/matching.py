"""Finding the order that a payment without a usable order id pays.

A payment fits the open orders of its exact amount that were placed within some
hours before it.  Popular prices fit very many orders, so no pairs are made.
Orders and payments are counted by amount and second, split into periods as
long as the time a payment may take, and running counts within a period answer
how many lie in reach.  A task never holds more of an amount than such a period
has seconds, however many orders share the price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import amount_value, money, order_total, quantity, status_flag, wall_clock_utc
from paylens.operators.followup import distinct_payments
from paylens.operators.linkage import loose_id, orphan_payments
from paylens.operators.versions import current_orders
from paylens.workspace import cut_lineage

HOUR_SECONDS = 3600


def in_reach(asking: DataFrame, offered: DataFrame, seconds: int) -> DataFrame:
    """For each different (amount, at) of ``asking``: ``found``, the number of
    ``offered`` rows (amount, at, item) of that amount from ``seconds`` before
    ``at`` up to it, and ``item``, the one found if there is only one.

    Rows with a NULL amount or time neither ask nor are found."""
    period = F.floor(F.col("at") / F.lit(seconds))
    offers = offered.dropna(subset=["amount", "at"]).groupBy("amount", "at").agg(F.count(F.lit(1)).alias("n"), F.max("item").alias("item"))
    offers = offers.select("amount", period.alias("period"), F.col("at").alias("place"), "n", "item")
    # Each question looks at the start of its own period and at the end of the one before.
    start = F.struct(period.alias("period"), F.col("at").alias("place"), F.lit(True).alias("looks_back"))
    end = F.struct((period - 1).alias("period"), (F.col("at") - seconds).alias("place"), F.lit(False).alias("looks_back"))
    asked = asking.select("amount", "at").dropna().distinct()
    questions = asked.select("amount", "at", F.inline(F.array(start, end)))

    def so_far(value: Column, order: Column) -> Column:
        period_rows = Window.partitionBy("amount", "period").orderBy(order)
        return value.over(period_rows.rangeBetween(Window.unboundedPreceding, Window.currentRow))

    def seen(value: Column) -> Column:
        return F.when(F.col("looks_back"), so_far(value, F.asc("place"))).otherwise(so_far(value, F.desc("place")))

    counted = questions.unionByName(offers, allowMissingColumns=True).select(
        "amount", "at", seen(F.sum("n")).alias("n"), seen(F.max("item")).alias("item")
    )
    answers = counted.where("at is not null").groupBy("amount", "at")
    answers = answers.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("found"), F.max("item").alias("item"))
    return answers.withColumn("item", F.when(F.col("found") == 1, F.col("item")))


def unassigned_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved payments, re-deliveries counted once, whose order id is missing or
    matches no order even when tidied."""
    orphans = orphan_payments(orders, payments.where(status_flag(F.col(S.STATUS))))
    return distinct_payments(orphans.where("reason in ('null_id', 'unknown')")).select(
        F.col(S.PAYMENT_ORDER_ID).alias("raw_payment_id"),
        wall_clock_utc(F.col(S.PROCESSED_AT)).alias("processed_at"),
        F.col(S.PAYMENT_METHOD).alias("payment_method"),
        amount_value(F.col(S.PAYMENT_AMOUNT)).alias("amount"),
    )


def open_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Current orders that no approved payment names, even untidily: order_id,
    their total as ``amount``, and created_at."""
    paid = payments.where(status_flag(F.col(S.STATUS))).select(loose_id(F.col(S.PAYMENT_ORDER_ID)).alias("loose"))
    current = current_orders(orders).withColumn("loose", loose_id(F.col(S.ORDER_ID)))
    total = order_total(money(F.col(S.UNIT_PRICE)), quantity(F.col(S.QUANTITY)))
    return current.join(paid.dropna().distinct(), "loose", "left_anti").select(
        F.col(S.ORDER_ID).alias("order_id"),
        total.cast(S.MONEY_SUM).alias("amount"),
        wall_clock_utc(F.col(S.CREATED_AT)).alias("created_at"),
    )


def match_unassigned(orders: DataFrame, payments: DataFrame, hours: int = 72) -> DataFrame:
    """Every unassigned payment with ``candidates``, the number of open orders it
    fits, and ``order_id``, the order it pays: set only where the payment fits no
    other order and the order no other such payment."""
    seconds = hours * HOUR_SECONDS
    unassigned = unassigned_payments(orders, payments).withColumn("at", F.unix_seconds("processed_at"))
    unassigned = cut_lineage(unassigned)
    placed_at = F.unix_seconds("created_at")
    offered = open_orders(orders, payments).select("amount", placed_at.alias("at"), F.struct("order_id", placed_at.alias("placed_at")).alias("item"))
    fits = cut_lineage(in_reach(unassigned, offered, seconds))

    # The same question from the order's side, with time running backwards.
    single = fits.where("found = 1").select("amount", F.col("at").alias("paid_at"), "item.order_id", (-F.col("item.placed_at")).alias("at"))
    rivals = in_reach(single, unassigned.select("amount", (-F.col("at")).alias("at"), F.lit(None).cast("string").alias("item")), seconds)
    certain = single.join(rivals.where("found = 1"), ["amount", "at"]).select("amount", F.col("paid_at").alias("at"), "order_id")
    matched = unassigned.join(fits.select("amount", "at", "found"), ["amount", "at"], "left").join(certain, ["amount", "at"], "left")
    candidates = F.coalesce("found", F.lit(0)).cast("long").alias("candidates")
    return matched.select("raw_payment_id", "processed_at", "payment_method", "amount", candidates, "order_id")
