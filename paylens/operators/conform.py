"""Typed and conformed views of the raw feeds.

Typing converts the text fields the report needs; conforming gives both feeds
the shared English names and computes the order total.  Both are lazy
projections that Catalyst collapses into the scan's stage, and column pruning
means a job that never uses a column never parses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import fraud_verdict, money, order_total, quantity, status_flag, wall_clock_utc


def typed_orders(raw: DataFrame) -> DataFrame:
    """Orders feed with price as decimal(12,2), quantity as int and the
    creation time as a UTC instant; other columns pass through as text."""
    return raw.select(
        F.col(S.ORDER_ID),
        F.col(S.PRODUCT),
        money(F.col(S.UNIT_PRICE)).alias(S.UNIT_PRICE),
        quantity(F.col(S.QUANTITY)).alias(S.QUANTITY),
        wall_clock_utc(F.col(S.CREATED_AT)).alias(S.CREATED_AT),
        F.col(S.STATE),
        F.col(S.CUSTOMER_ID),
    )


def typed_payments(raw: DataFrame, *extra: str) -> DataFrame:
    """Payments feed with the processing time as a UTC instant and the status
    as a three-valued boolean; amount, verdict and score stay text.  ``extra``
    columns are carried after them."""
    return raw.select(
        F.col(S.FRAUD_ASSESSMENT),
        wall_clock_utc(F.col(S.PROCESSED_AT)).alias(S.PROCESSED_AT),
        F.col(S.PAYMENT_METHOD),
        F.col(S.PAYMENT_ORDER_ID),
        status_flag(F.col(S.STATUS)).alias(S.STATUS),
        F.col(S.PAYMENT_AMOUNT),
        *[F.col(name) for name in extra],
    )


def conformed_orders(raw: DataFrame, *extra: str) -> DataFrame:
    """``order_id, state, order_date, order_total`` from the raw orders feed.

    ``extra`` raw columns (such as the product or customer) are carried
    after them for jobs that need them."""
    return raw.select(
        F.col(S.ORDER_ID).alias(S.C_ORDER_ID),
        F.col(S.STATE).alias(S.C_STATE),
        wall_clock_utc(F.col(S.CREATED_AT)).alias(S.C_ORDER_DATE),
        order_total(money(F.col(S.UNIT_PRICE)), quantity(F.col(S.QUANTITY))).alias(S.C_ORDER_TOTAL),
        *[F.col(name) for name in extra],
    )


def conformed_payments(raw: DataFrame, *extra: str) -> DataFrame:
    """``order_id, payment_method, payment_status, fraud_flag,
    processing_date`` from the raw payments feed; the verdict stays raw text."""
    return raw.select(
        F.col(S.PAYMENT_ORDER_ID).alias(S.C_ORDER_ID),
        F.col(S.PAYMENT_METHOD).alias(S.C_PAYMENT_METHOD),
        status_flag(F.col(S.STATUS)).alias(S.C_PAYMENT_STATUS),
        fraud_verdict(F.col(S.FRAUD_ASSESSMENT)).alias(S.C_FRAUD_FLAG),
        wall_clock_utc(F.col(S.PROCESSED_AT)).alias(S.C_PROCESSING_DATE),
        *[F.col(name) for name in extra],
    )
