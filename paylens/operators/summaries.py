"""Business summaries over orders, payments and the report.

Wherever orders meet payments the payments are first reduced to one row per
order id (counts, extremes), so the join pairs one row per id on each side
instead of every attempt with every order row: the product of the two counts
gives the number of pairs, and a hot order id costs one row, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import (
    money,
    order_total,
    product_key,
    quantity,
    score_value,
    status_text,
    utc_date,
    utc_month,
    verdict_boolean,
    wall_clock_utc,
)
from paylens.operators.attempts import payment_facts
from paylens.operators.skew import salted_join
from paylens.operators.versions import current_orders


def _zero_sum(c: str | Column, dtype: str = "decimal(22,2)") -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(dtype))


def refusal_rate_by_state(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per raw state: order-payment pairs over all years, pairs with a known
    outcome, refused pairs, legitimately refused pairs and the refusal rate."""
    per_id = (
        payment_facts(payments)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("p"),
            F.count("status").alias("k"),
            F.count_if("refused").alias("r"),
            F.count_if("legit_refused").alias("l"),
        )
    )
    order_side = (
        orders.where(F.col(S.ORDER_ID).isNotNull())
        .groupBy(F.col(S.ORDER_ID).alias("order_id"), F.col(S.STATE).alias("state"))
        .agg(F.count(F.lit(1)).alias("o"))
    )
    joined = order_side.join(per_id, "order_id")
    return (
        joined.groupBy("state")
        .agg(
            F.sum(F.col("o") * F.col("p")).alias("pairs"),
            F.sum(F.col("o") * F.col("k")).alias("known"),
            F.sum(F.col("o") * F.col("r")).alias("refused"),
            F.sum(F.col("o") * F.col("l")).alias("legit_refused"),
        )
        .withColumn("refusal_rate", F.when(F.col("known") > 0, F.col("refused") / F.col("known")))
    )


def customer_refusal_history(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer of current orders: orders with payments, attempts,
    refusals, legitimate refusals and the latest refusal time."""
    owners = (
        current_orders(orders)
        .where(F.col(S.CUSTOMER_ID).isNotNull())
        .select(F.col(S.ORDER_ID).alias("order_id"), F.col(S.CUSTOMER_ID).alias("customer_id"))
    )
    per_id = (
        payment_facts(payments)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if("refused").alias("refused"),
            F.count_if("legit_refused").alias("legit_refused"),
            F.max(F.when(F.col("refused"), F.col("processed_at"))).alias("last_refused_at"),
        )
    )
    return (
        owners.join(per_id, "order_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("attempts").alias("attempts"),
            F.sum("refused").alias("refused"),
            F.sum("legit_refused").alias("legit_refused"),
            F.max("last_refused_at").alias("last_refused_at"),
        )
    )


def daily_orders_by_state(orders: DataFrame) -> DataFrame:
    """Per UTC creation day and raw state, over current order versions: orders,
    items and order value."""
    cur = current_orders(orders)
    price = money(F.col(S.UNIT_PRICE))
    qty = quantity(F.col(S.QUANTITY))
    dated = cur.select(
        utc_date(wall_clock_utc(F.col(S.CREATED_AT))).alias("day"),
        F.col(S.STATE).alias("state"),
        qty.alias("qty"),
        order_total(price, qty).alias("total"),
    ).where(F.col("day").isNotNull())
    return dated.groupBy("day", "state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("items"),
        F.sum("total").cast(S.MONEY_SUM).alias("value"),
    )


def refusal_summary_by_state_method(pairs: DataFrame) -> DataFrame:
    """Per (state, payment method) of report rows: rows, distinct orders and value."""
    per_order = pairs.groupBy(S.C_STATE, S.C_PAYMENT_METHOD, S.C_ORDER_ID).agg(
        F.count(F.lit(1)).alias("n"), F.sum(S.C_ORDER_TOTAL).alias("v")
    )
    return per_order.groupBy(S.C_STATE, S.C_PAYMENT_METHOD).agg(
        F.sum("n").alias("report_rows"),
        F.count(S.C_ORDER_ID).alias("distinct_orders"),
        F.sum("v").cast(S.MONEY_SUM).alias("total_value"),
    )


def refusal_monthly_trend(pairs: DataFrame) -> DataFrame:
    """Per UTC month of the order date: report pairs, distinct orders, value."""
    monthly = pairs.where(F.col(S.C_ORDER_DATE).isNotNull()).withColumn("month", utc_month(F.col(S.C_ORDER_DATE)))
    per_order = monthly.groupBy("month", S.C_ORDER_ID).agg(
        F.count(F.lit(1)).alias("n"), F.sum(S.C_ORDER_TOTAL).alias("v")
    )
    return per_order.groupBy("month").agg(
        F.sum("n").alias("report_rows"),
        F.count(S.C_ORDER_ID).alias("distinct_orders"),
        F.sum("v").cast(S.MONEY_SUM).alias("total_value"),
    )


def method_pivot_by_state(pairs: DataFrame) -> DataFrame:
    """One row per state with a count column per known payment method and
    ``other`` for everything else, NULL included."""
    group = F.when(F.col(S.C_PAYMENT_METHOD).isin(S.KNOWN_METHODS), F.col(S.C_PAYMENT_METHOD)).otherwise(
        F.lit("other")
    )
    columns = S.KNOWN_METHODS + ["other"]
    pivoted = pairs.withColumn("method_group", group).groupBy(S.C_STATE).pivot("method_group", columns).count()
    return pivoted.select(S.C_STATE, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def top_products_refused_value(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` normalised products with the largest refused-legitimate
    value (ties by product ascending, NULL last), ranked from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only k rows per partition move."""
    per_product = pairs.groupBy(product_key(F.col(S.PRODUCT)).alias("product")).agg(
        _zero_sum(S.C_ORDER_TOTAL).cast(S.MONEY_SUM).alias("refused_value"), F.count(F.lit(1)).alias("report_rows")
    )
    top = per_product.orderBy(F.col("refused_value").desc(), F.col("product").asc_nulls_last()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("refused_value").desc(), F.col("product").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rank"), "product", "refused_value", "report_rows")


def top_customers_refused_by_state(pairs: DataFrame, k: int = 3, fan_out: int = 64) -> DataFrame:
    """Per state, the ``k`` customers with the largest refused-legitimate value
    (ties by rows descending, then customer id ascending), ranked from 1.

    A state may hold a large share of all customers, so candidates are first
    cut to the top ``k`` within (state, hash bucket of the customer) and the
    final ranking per state sees at most ``k * fan_out`` rows."""
    per_customer = (
        pairs.where(F.col(S.CUSTOMER_ID).isNotNull())
        .groupBy(S.C_STATE, F.col(S.CUSTOMER_ID).alias("customer_id"))
        .agg(
            _zero_sum(S.C_ORDER_TOTAL).cast(S.MONEY_SUM).alias("refused_value"),
            F.count(F.lit(1)).alias("report_rows"),
        )
    )
    order = [F.col("refused_value").desc(), F.col("report_rows").desc(), F.col("customer_id").asc()]
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(fan_out))
    local = per_customer.withColumn("bucket", bucket).withColumn(
        "r", F.row_number().over(Window.partitionBy(S.C_STATE, "bucket").orderBy(*order))
    ).where(F.col("r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(S.C_STATE).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        S.C_STATE, F.col("rank").cast("int").alias("rank"), "customer_id", "refused_value", "report_rows"
    )


def rolling_7day_refusals_by_state(pairs: DataFrame, days: int = 7) -> DataFrame:
    """Per state and UTC order day with report rows: the day's rows and the
    rows and value of that day and the ``days - 1`` days before."""
    daily = pairs.groupBy(S.C_STATE, utc_date(F.col(S.C_ORDER_DATE)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows_day"), _zero_sum(S.C_ORDER_TOTAL).alias("value_day")
    ).where(F.col("day").isNotNull())
    span = Window.partitionBy(S.C_STATE).orderBy(F.unix_date(F.col("day"))).rangeBetween(-(days - 1), 0)
    return daily.select(
        S.C_STATE,
        "day",
        "rows_day",
        F.sum("rows_day").over(span).alias("rows_7d"),
        F.sum("value_day").over(span).cast(S.MONEY_SUM).alias("value_7d"),
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer of current orders: orders, first and last order time,
    total value and distinct states."""
    cur = current_orders(orders).where(F.col(S.CUSTOMER_ID).isNotNull())
    facts = cur.select(
        F.col(S.CUSTOMER_ID).alias("customer_id"),
        F.col(S.STATE).alias("state"),
        wall_clock_utc(F.col(S.CREATED_AT)).alias("created"),
        order_total(money(F.col(S.UNIT_PRICE)), quantity(F.col(S.QUANTITY))).alias("total"),
    )
    per_state = facts.groupBy("customer_id", "state").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("created").alias("first"),
        F.max("created").alias("last"),
        F.sum("total").alias("v"),
    )
    return per_state.groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.min("first").alias("first_order"),
        F.max("last").alias("last_order"),
        F.sum("v").cast(S.MONEY_SUM).alias("total_value"),
        F.count("state").alias("states"),
    )


def product_name_variants(orders: DataFrame) -> DataFrame:
    """Per normalised product name: distinct raw spellings, rows and the
    longest raw text in characters."""
    raw = orders.where(F.col(S.PRODUCT).isNotNull()).groupBy(S.PRODUCT).agg(F.count(F.lit(1)).alias("n"))
    return raw.groupBy(product_key(F.col(S.PRODUCT)).alias("product")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("rows"),
        F.max(F.char_length(S.PRODUCT)).cast("int").alias("max_chars"),
    )


def fraud_score_bands(payments: DataFrame) -> DataFrame:
    """Attempts and refusals per band of ten score points and verdict."""
    assessment = F.col(S.FRAUD_ASSESSMENT)
    score = score_value(assessment.getField(S.FRAUD_SCORE))
    band = F.when(score.isNotNull(), F.least(F.floor(score / 10) * 10, F.lit(90))).cast("int")
    scored = payments.select(
        band.alias("band"),
        verdict_boolean(assessment.getField(S.FRAUD_VERDICT)).alias("verdict"),
        (status_text(F.col(S.STATUS)) == "false").alias("refused"),
    ).where(F.col("band").isNotNull())
    return scored.groupBy("band", "verdict").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.coalesce("refused", F.lit(False))).alias("refused")
    )


def earliest_creation(orders: DataFrame) -> DataFrame:
    """Per order id, the earliest creation time among its rows."""
    return (
        orders.where(F.col(S.ORDER_ID).isNotNull())
        .groupBy(F.col(S.ORDER_ID).alias("order_id"))
        .agg(F.min(wall_clock_utc(F.col(S.CREATED_AT))).alias("order_created"))
        .where(F.col("order_created").isNotNull())
    )


def processing_delay_by_method(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per raw payment method: payments with a delay after their order's
    earliest creation, mean and largest delay in seconds, and negative delays."""
    facts = payment_facts(payments).where(F.col("processed_at").isNotNull())
    delays = salted_join(facts, earliest_creation(orders), "order_id").select(
        "payment_method",
        (F.unix_seconds(F.col("processed_at")) - F.unix_seconds(F.col("order_created"))).alias("delay"),
    )
    return delays.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col("delay") < 0).alias("negative_delays"),
    )


def payments_before_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows stamped before their order's earliest creation time."""
    facts = payment_facts(payments).where(F.col("processed_at").isNotNull())
    paired = salted_join(facts, earliest_creation(orders), "order_id")
    early = paired.where(F.col("processed_at") < F.col("order_created"))
    return early.select(
        "order_id",
        "payment_method",
        "processed_at",
        "order_created",
        (F.unix_seconds(F.col("order_created")) - F.unix_seconds(F.col("processed_at"))).alias("seconds_early"),
    )


def amount_mismatch_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments of orders with a known total whose amount is missing
    (``missing``), unreadable (``unparsed``) or equal to none of the order's
    distinct totals (``different``)."""
    totals = (
        orders.where(F.col(S.ORDER_ID).isNotNull())
        .select(
            F.col(S.ORDER_ID).alias("order_id"),
            order_total(money(F.col(S.UNIT_PRICE)), quantity(F.col(S.QUANTITY))).alias("total"),
        )
        .where(F.col("total").isNotNull())
        .distinct()
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("total")).alias("order_totals"))
    )
    raw = F.col(S.PAYMENT_AMOUNT)
    amount = F.when(F.regexp_like(raw, F.lit(r"^-?[0-9]+\.[0-9]{2}$")), raw.try_cast(S.MONEY))
    rows = payments.select(
        F.col(S.PAYMENT_ORDER_ID).alias("order_id"), S.PROCESSED_AT, raw.alias("raw_amount"), amount.alias("amount")
    )
    issue = (
        F.when(F.col("raw_amount").isNull(), F.lit("missing"))
        .when(F.col("amount").isNull(), F.lit("unparsed"))
        .when(~F.array_contains("order_totals", F.col("amount")), F.lit("different"))
    )
    return (
        salted_join(rows, totals, "order_id")
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("order_id", S.PROCESSED_AT, "raw_amount", "amount", "order_totals", "issue")
    )


def state_verdict_drift(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per raw state and UTC month of payment processing, over all
    order-payment pairs: refused pairs, those whose verdict reads false, and
    the legitimate share, a signal of drift in the fraud assessment.

    Payments are reduced to one row per (order id, month) and orders to one
    row per (order id, state) before the join; pair counts are products."""
    per_id_month = (
        payment_facts(payments)
        .where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull() & F.col("refused"))
        .groupBy("order_id", utc_month(F.col("processed_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("r"), F.count_if("legit_refused").alias("l"))
    )
    order_side = (
        orders.where(F.col(S.ORDER_ID).isNotNull())
        .groupBy(F.col(S.ORDER_ID).alias("order_id"), F.col(S.STATE).alias("state"))
        .agg(F.count(F.lit(1)).alias("o"))
    )
    return (
        order_side.join(per_id_month, "order_id")
        .groupBy("state", "month")
        .agg(F.sum(F.col("o") * F.col("r")).alias("refused"), F.sum(F.col("o") * F.col("l")).alias("legit_refused"))
        .withColumn("legit_share", F.col("legit_refused") / F.col("refused"))
    )
