"""Row counts at each stage of a report run, kept with every run.

The counts come from three aggregations (orders, payments, the report), each
a single pass with conditional counts, and are appended to an audit table
tagged with the run id and time, so monitoring can compare runs and
reconcile a report with its inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import utc_year, wall_clock_utc
from paylens.operators import report
from paylens.operators.conform import conformed_payments

STAGES = [
    "orders_read",
    "orders_in_year",
    "payments_read",
    "payments_qualifying",
    "report_rows",
    "report_orders",
    "report_null_state",
]


def _as_stages(wide: DataFrame, names: list[str]) -> DataFrame:
    """One ``(stage, seq, rows)`` row per named count of a one-row aggregate."""
    entries = [
        F.struct(
            F.lit(n).alias("stage"), F.lit(STAGES.index(n) + 1).alias("seq"), F.col(n).cast("bigint").alias("rows")
        )
        for n in names
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.stage", "e.seq", "e.rows")


def stage_counts(orders: DataFrame, payments: DataFrame, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """``(stage, seq, rows)`` for the seven stages of a report run."""
    in_year = F.coalesce(utc_year(wall_clock_utc(F.col(S.CREATED_AT))) == year, F.lit(False))
    order_counts = orders.agg(F.count(F.lit(1)).alias("orders_read"), F.count_if(in_year).alias("orders_in_year"))
    qualifies = F.coalesce(report.qualifies(), F.lit(False))
    payment_counts = conformed_payments(payments).agg(
        F.count(F.lit(1)).alias("payments_read"), F.count_if(qualifies).alias("payments_qualifying")
    )
    pairs = report.report_pairs(orders, payments, year)
    per_order = pairs.groupBy(S.C_ORDER_ID).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(S.C_STATE).isNull()).alias("null_state")
    )
    report_counts = per_order.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("report_rows"),
        F.count(F.lit(1)).alias("report_orders"),
        F.coalesce(F.sum("null_state"), F.lit(0)).alias("report_null_state"),
    )
    return (
        _as_stages(order_counts, STAGES[0:2])
        .unionByName(_as_stages(payment_counts, STAGES[2:4]))
        .unionByName(_as_stages(report_counts, STAGES[4:7]))
    )


def record_stage_counts(
    spark: SparkSession,
    orders: DataFrame,
    payments: DataFrame,
    audit_dir: str,
    year: int = report.DEFAULT_REPORT_YEAR,
) -> DataFrame:
    """Append this run's stage counts to the audit table at ``audit_dir`` and
    return them."""
    run_id = uuid.uuid4().hex
    counts = stage_counts(orders, payments, year).select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_at"), F.lit(year).alias("year"), "*"
    )
    counts.write.mode("append").parquet(audit_dir)
    return spark.read.parquet(audit_dir).where(F.col("run_id") == run_id).select("stage", "seq", "rows")
