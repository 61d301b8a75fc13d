"""Per-payment features shared by the payment models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import (
    fraud_verdict,
    money,
    order_total,
    quantity,
    status_flag,
    utc_hour,
    verdict_boolean,
    wall_clock_utc,
)
from paylens.operators.attempts import attempt_positions, payment_facts
from paylens.functions import landing_day
from paylens.operators.skew import salted_join
from paylens.operators.versions import current_orders

NUMERIC_FEATURES = [
    "score",
    "score_missing",
    "amount",
    "amount_missing",
    "order_total",
    "order_missing",
    "amount_ratio",
    "hour",
    "status_refused",
    "status_unknown",
    "quantity",
    "attempt_no",
]


def payment_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment row with model features, its landing-file day, its
    verdict reading (``fraud_label``) and its status reading.

    Order attributes come from the order's current row, joined on the raw
    id; payments of unknown orders keep NULL order features (with a missing
    flag) rather than being dropped."""
    a = F.col(S.FRAUD_ASSESSMENT)
    score_text = F.trim(a.getField(S.FRAUD_SCORE))
    # Amounts may carry a currency sign or Brazilian separators (1.234,56).
    amount_text = F.regexp_replace(F.col(S.PAYMENT_AMOUNT), r"^R\$\s*", "")
    amount_text = F.regexp_replace(amount_text, r"^(-?[0-9]+)\.([0-9]{3}),", "$1$2.")
    amount_text = F.regexp_replace(amount_text, ",", ".")
    cur = current_orders(orders).select(
        F.col(S.ORDER_ID).alias("order_key"),
        order_total(money(F.col(S.UNIT_PRICE)), quantity(F.col(S.QUANTITY))).cast("double").alias("order_total"),
        quantity(F.col(S.QUANTITY)).cast("double").alias("quantity"),
    )
    base = payments.select(
        S.SOURCE_FILE,
        S.PAYMENT_ORDER_ID,
        S.PROCESSED_AT,
        F.lower(F.trim(F.col(S.PAYMENT_METHOD))).alias("method"),
        score_text.try_cast("double").alias("score_raw"),
        amount_text.try_cast("double").alias("amount_raw"),
        wall_clock_utc(F.col(S.PROCESSED_AT)).alias("processed_ts"),
        utc_hour(wall_clock_utc(F.col(S.PROCESSED_AT))).cast("double").alias("hour_raw"),
        status_flag(F.col(S.STATUS)).alias("status"),
        verdict_boolean(fraud_verdict(a)).alias("fraud_label"),
        landing_day(F.col(S.SOURCE_FILE)).alias("file_day"),
    )
    positions = attempt_positions(payment_facts(payments)).select(
        F.col("order_id").alias("pos_order"),
        F.col("processed_at").alias("pos_time"),
        F.col("attempt_no").cast("double").alias("attempt_raw"),
    )
    joined = salted_join(base, cur.withColumnRenamed("order_key", S.PAYMENT_ORDER_ID), S.PAYMENT_ORDER_ID, "left")
    joined = joined.join(
        positions,
        (joined[S.PAYMENT_ORDER_ID] == positions["pos_order"])
        & joined["processed_ts"].eqNullSafe(positions["pos_time"]),
        "left",
    ).drop("pos_order", "pos_time")
    return joined.select(
        "*",
        F.coalesce("score_raw", F.lit(-1.0)).alias("score"),
        F.col("score_raw").isNull().cast("double").alias("score_missing"),
        F.coalesce("amount_raw", F.lit(0.0)).alias("amount"),
        F.col("amount_raw").isNull().cast("double").alias("amount_missing"),
        F.col("order_total").isNull().cast("double").alias("order_missing"),
        F.when(F.col("order_total") > 0, F.col("amount_raw") / F.col("order_total")).alias("ratio_raw"),
        F.coalesce("hour_raw", F.lit(-1.0)).alias("hour"),
        F.coalesce(~F.col("status"), F.lit(False)).cast("double").alias("status_refused"),
        F.col("status").isNull().cast("double").alias("status_unknown"),
        F.coalesce("attempt_raw", F.lit(0.0)).alias("attempt_no"),
    ).select(
        "*",
        F.coalesce("ratio_raw", F.lit(-1.0)).alias("amount_ratio"),
    ).fillna(0.0, subset=["order_total", "quantity"])
