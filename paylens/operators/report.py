"""The refused-but-legitimate payments report.

Which orders created in the report year had a payment that was refused
although fraud analysis judged it legitimate?  The answer has one row per
pair of an order row of that year and such a payment of the same order id;
nothing deduplicates, so two refused payments give two rows, each carrying
the full order total.  The year is the order's, the total comes from the
order, and ids match as raw text.

Plan shape: each side is scanned, projected and filtered in its own stage, the
sides meet in one equi-join on the
order id that Spark plans as a broadcast-hash join when the filtered orders
are measured small and as a sort-merge join otherwise (adaptive execution
splits large partitions across tasks); an order id holding a large share of
the payments is salted over many tasks, and a range-partitioned sort orders
the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import utc_year, verdict_boolean_strict
from paylens.operators.conform import conformed_orders, conformed_payments
from paylens.operators.skew import salted_join

DEFAULT_REPORT_YEAR = 2025


def in_report_year(orders: DataFrame, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """Conformed orders created in ``year`` (UTC); both edges of the year count,
    a NULL order date never does."""
    return orders.where(utc_year(F.col(S.C_ORDER_DATE)) == F.lit(year))


def qualifies(status: str = S.C_PAYMENT_STATUS, verdict: str = S.C_FRAUD_FLAG) -> Column:
    """True for a refused payment (status false) whose fraud verdict reads
    false; NULL or false otherwise.  A verdict text with no boolean reading
    fails the job."""
    return (verdict_boolean_strict(F.col(verdict)) == F.lit(False)) & (F.col(status) == F.lit(False))


def refused_legitimate(payments: DataFrame) -> DataFrame:
    """Conformed payments refused (status false) while the fraud verdict reads
    false.  A NULL status or verdict drops the row."""
    return payments.where(qualifies())


def pair_orders_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner equi-join on the raw order id: one row per matching pair, repeats
    on either side multiplying, NULL ids matching nothing.  Payments are the
    side whose order ids can be hot, so they are salted."""
    return salted_join(payments, orders, S.C_ORDER_ID, "inner")


def report_projection(pairs: DataFrame) -> DataFrame:
    """The report's five columns, in report order."""
    return pairs.select(*S.REPORT_COLUMNS)


def sort_report(report: DataFrame, *ties: str) -> DataFrame:
    """Ascending by state, payment method and order date, NULLs first.

    Rows that tie may come in any order.  Sorting them by the columns ``ties``
    lets a large group of them spread over several tasks."""
    return report.orderBy(
        F.col(S.C_STATE).asc_nulls_first(),
        F.col(S.C_PAYMENT_METHOD).asc_nulls_first(),
        F.col(S.C_ORDER_DATE).asc_nulls_first(),
        *ties,
    )


def publish_names(report: DataFrame) -> DataFrame:
    """Rename the report columns to the names it carries on disk."""
    return report.withColumnsRenamed(S.PUBLISHED_NAMES)


def year_orders(raw_orders: DataFrame, year: int = DEFAULT_REPORT_YEAR, *extra: str) -> DataFrame:
    """Conformed orders of the report year, read from the raw feed.  Every
    creation time is parsed, so a malformed one fails the job."""
    return in_report_year(conformed_orders(raw_orders, *extra), year)


def qualifying_payments(raw_payments: DataFrame, *extra: str) -> DataFrame:
    """Conformed payments that qualify for the report, read from the raw feed."""
    return refused_legitimate(conformed_payments(raw_payments, *extra))


def report_pairs(
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    year: int = DEFAULT_REPORT_YEAR,
    order_extra: tuple[str, ...] = (),
    payment_extra: tuple[str, ...] = (),
) -> DataFrame:
    """Unsorted report rows, with optional raw columns of either side carried
    along (the product or customer of the order, the payment's landing file)."""
    orders = year_orders(raw_orders, year, *order_extra)
    payments = qualifying_payments(raw_payments, *payment_extra)
    pairs = pair_orders_payments(orders, payments)
    return pairs.select(*S.REPORT_COLUMNS, *order_extra, *payment_extra)


def refused_legitimate_report(
    raw_orders: DataFrame, raw_payments: DataFrame, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """The sorted report over the raw feeds."""
    pairs = report_pairs(raw_orders, raw_payments, year, payment_extra=(S.PROCESSED_AT,))
    return report_projection(sort_report(pairs, S.PROCESSED_AT))


def report_order_summary(report: DataFrame) -> DataFrame:
    """One row per order id of a report: its report rows, its distinct
    (state, total, date) versions, its largest total and earliest date.

    Two aggregation steps replace a distinct count: the first collapses
    repeated versions (with a partial aggregate before the shuffle), the
    second sums per order."""
    versions = report.groupBy(S.C_ORDER_ID, S.C_STATE, S.C_ORDER_TOTAL, S.C_ORDER_DATE).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return versions.groupBy(S.C_ORDER_ID).agg(
        F.sum("rows").alias("report_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max(S.C_ORDER_TOTAL).alias("max_order_total"),
        F.min(S.C_ORDER_DATE).alias("first_order_date"),
    )
