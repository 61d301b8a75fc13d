"""Table-level entry points.

Each function reads the feed tables it needs from ``tables_dir`` (a folder
holding ``<name>.parquet`` tables), runs one job and returns its result as a
DataFrame.  The DataFrame-level operators they call live in
``paylens.operators``, ``paylens.plans``, ``paylens.streaming`` and
``paylens.models`` and can be used directly on any DataFrames of the same
shape.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import functions, tables, workspace
from paylens.operators import approx, attempts, conform, followup, history, linkage, matching, quality, report, summaries, versions
from paylens.plans import audit, daily, incremental, landing, publish, upkeep
from paylens.models import classifiers, payment_history, segments
from paylens.sources import files
from paylens.streaming import jobs as stream_jobs


def refused_legitimate_report(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Orders of ``year`` whose payment was refused although judged legitimate."""
    return report.refused_legitimate_report(
        tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), year
    )


def orders_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders feed with typed price, quantity and creation time."""
    return conform.typed_orders(tables.order_rows(spark, tables_dir))


def payments_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments feed with typed processing time and status."""
    return conform.typed_payments(tables.payment_rows(spark, tables_dir))


def orders_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders under the shared names, with the order total."""
    return conform.conformed_orders(tables.order_rows(spark, tables_dir))


def payments_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments under the shared names, with parsed status and raw verdict."""
    return conform.conformed_payments(tables.payment_rows(spark, tables_dir))


def filter_report_year(spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """Conformed orders created in the report year."""
    return report.in_report_year(conform.conformed_orders(tables.order_rows(spark, tables_dir)), year)


def filter_refused_legitimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed payments refused while judged legitimate."""
    return report.refused_legitimate(conform.conformed_payments(tables.payment_rows(spark, tables_dir)))


def join_orders_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conformed order row paired with every payment of the same id."""
    orders = conform.conformed_orders(tables.order_rows(spark, tables_dir))
    payments = conform.conformed_payments(tables.payment_rows(spark, tables_dir))
    return report.pair_orders_payments(orders, payments).select(
        "order_id", "state", "order_date", "order_total",
        "payment_method", "payment_status", "fraud_flag", "processing_date",
    )


def report_order_summary(spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """The report collapsed to one row per order id."""
    pairs = report.report_pairs(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), year)
    return report.report_order_summary(pairs)


# --- data quality -----------------------------------------------------------

def status_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw payment status spelling, its count and the report's reading."""
    return quality.status_text_profile(tables.payment_rows(spark, tables_dir))


def verdict_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw fraud verdict spelling, its reading and count."""
    return quality.verdict_text_profile(tables.payment_rows(spark, tables_dir))


def csv_line_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing order CSV lines that break the seven-column layout."""
    return quality.csv_line_defects(tables.order_csv_lines(spark, tables_dir))


def json_line_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing payment JSON lines that are broken or carry unexpected keys or values."""
    return quality.json_line_defects(tables.payment_json_lines(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, blanks and distinct values per column of both raw feeds."""
    return quality.column_null_profile(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir))


def late_payment_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment landing file, rows that arrived late and how late."""
    return quality.late_payment_arrivals(tables.payment_rows(spark, tables_dir))


def exact_duplicate_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows delivered more than once, identical in every column."""
    return quality.exact_duplicates(tables.order_rows(spark, tables_dir))


def exact_duplicate_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows delivered more than once, identical in every field."""
    return quality.exact_duplicates(tables.payment_rows(spark, tables_dir))


# --- versions and linkage ------------------------------------------------

def conflicting_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids arriving with conflicting contents."""
    return versions.conflicting_order_versions(tables.order_rows(spark, tables_dir))


def order_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order id."""
    return versions.order_latest_version(tables.order_rows(spark, tables_dir))


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose order id matches no order, with the reason."""
    return linkage.orphan_payments(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir))


def orders_without_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids with no payment attempt at all."""
    return linkage.orders_without_payment(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir))


def order_id_collision_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers linked through shared order ids, by connected component."""
    return linkage.collision_components(tables.order_rows(spark, tables_dir))


# --- payment attempts --------------------------------------------------------

def payment_outcome_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of all payment attempts per order id."""
    return attempts.payment_outcome_per_order(tables.payment_rows(spark, tables_dir))


def recovered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders recovered by an approval after a legitimate refusal."""
    return attempts.recovered_orders(tables.payment_rows(spark, tables_dir))


def payment_attempt_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment attempts numbered in processing order per order."""
    return attempts.payment_attempt_sequence(tables.payment_rows(spark, tables_dir))


def first_payment_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's first payment attempt."""
    return attempts.first_payment_per_order(tables.payment_rows(spark, tables_dir))


def method_switch_after_refusal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment method changes right after a refusal."""
    return attempts.method_switch_after_refusal(tables.payment_rows(spark, tables_dir))


def card_testing_bursts(spark: SparkSession, tables_dir: str, min_refused: int = 5) -> DataFrame:
    """Ten-minute windows with many refused attempts on one order."""
    return attempts.card_testing_bursts(tables.payment_rows(spark, tables_dir), min_refused)


def hourly_refusal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refusal rate by UTC hour of day and payment method."""
    return attempts.hourly_refusal_profile(tables.payment_rows(spark, tables_dir))


def daily_payment_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payment attempts by outcome."""
    return attempts.daily_payment_status_counts(tables.payment_rows(spark, tables_dir))


# --- summaries --------------------------------------------------------------

def _pairs(spark: SparkSession, tables_dir: str, year: int, order_extra: tuple[str, ...] = ()) -> DataFrame:
    return report.report_pairs(
        tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), year, order_extra
    )


def refusal_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of payment attempts refused per state."""
    return summaries.refusal_rate_by_state(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir))


def customer_refusal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, attempts and refusals over current orders."""
    return summaries.customer_refusal_history(
        tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir)
    )


def daily_orders_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders, items and value per state over current orders."""
    return summaries.daily_orders_by_state(tables.order_rows(spark, tables_dir))


def refusal_summary_by_state_method(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Refused-legitimate rows, orders and value per state and method."""
    return summaries.refusal_summary_by_state_method(_pairs(spark, tables_dir, year))


def refusal_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly refused-legitimate pairs over every year."""
    orders = conform.conformed_orders(tables.order_rows(spark, tables_dir))
    payments = report.qualifying_payments(tables.payment_rows(spark, tables_dir))
    return summaries.refusal_monthly_trend(report.pair_orders_payments(orders, payments))


def method_pivot_by_state(spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """Report rows per state with one count column per payment method."""
    return summaries.method_pivot_by_state(_pairs(spark, tables_dir, year))


def top_products_refused_value(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR, k: int = 10
) -> DataFrame:
    """Top products by refused-legitimate value."""
    return summaries.top_products_refused_value(_pairs(spark, tables_dir, year, ("PRODUTO",)), k)


def top_customers_refused_by_state(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR, k: int = 3
) -> DataFrame:
    """Per state, the customers with the most refused-legitimate value."""
    return summaries.top_customers_refused_by_state(_pairs(spark, tables_dir, year, ("ID_CLIENTE",)), k)


def rolling_7day_refusals_by_state(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Seven-day rolling refused-legitimate rows and value per state."""
    return summaries.rolling_7day_refusals_by_state(_pairs(spark, tables_dir, year))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, current orders, dates, value and states."""
    return summaries.customer_order_summary(tables.order_rows(spark, tables_dir))


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untidy product texts grouped by normalised name."""
    return summaries.product_name_variants(tables.order_rows(spark, tables_dir))


def fraud_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud scores in bands of ten by verdict, with refusals."""
    return summaries.fraud_score_bands(tables.payment_rows(spark, tables_dir))


def processing_delay_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between order creation and payment processing per method."""
    return summaries.processing_delay_by_method(
        tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir)
    )


def payments_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment attempts stamped before their order was created."""
    return summaries.payments_before_order(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir))


def amount_mismatch_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose amount is missing, unreadable or matches no order total."""
    return summaries.amount_mismatch_payments(
        tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir)
    )


def lost_sales_followup(spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """Orders refused although legitimate that never got an approved payment."""
    return followup.lost_sales(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), year)


def order_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every current order still owes or was paid too much."""
    return followup.order_settlement(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir))


def unassigned_payment_matching(spark: SparkSession, tables_dir: str, hours: int = 72) -> DataFrame:
    """Approved payments without a known order id, with the open order each pays."""
    return matching.match_unassigned(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), hours)


def repeat_purchase_after_refusal(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Share of customers who order again within ``days``, by payment outcome."""
    return followup.repeat_purchases(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), days)


def report_missed_by_formatting(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Pairs that the report misses because an id or a status is untidy text."""
    return followup.missed_by_formatting(
        tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), year
    )


def refusal_reason_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refusals per issuer response code."""
    return followup.refusal_reasons(tables.payment_response_rows(spark, tables_dir))


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's history as dated versions."""
    return history.order_version_history(tables.order_rows(spark, tables_dir))


def report_month_end_history(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Monthly report figures as they stood at every month's end."""
    return history.report_month_ends(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), year)


# --- approximate answers ---------------------------------------------------

def approx_score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fraud score percentiles per verdict."""
    return approx.approx_score_percentiles(tables.payment_rows(spark, tables_dir))


def approx_distinct_customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per state."""
    return approx.approx_distinct_customers_by_state(tables.order_rows(spark, tables_dir))


def approx_heavy_hitter_orders(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Order ids drawing the most payment attempts."""
    return approx.approx_heavy_hitter_orders(tables.payment_rows(spark, tables_dir), min_share)


def sampled_refusal_estimate(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Refusals per method estimated from a Bernoulli sample."""
    return approx.sampled_refusal_estimate(tables.payment_rows(spark, tables_dir), fraction)


# --- jobs that write tables ------------------------------------------------------


def report_save_modes(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", mode: str = "overwrite", out_dir: str | None = None
) -> DataFrame:
    """Write the 2025 report twice to a new folder in ``fmt`` with save
    ``mode`` and read the folder back (``errorifexists`` refuses the second
    write and keeps the first)."""
    rows = report.report_pairs(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir))
    out_dir = out_dir or workspace.fresh_folder(spark, "save-modes")
    publish.write_twice(rows, out_dir, fmt, mode)
    return spark.read.format(fmt).load(out_dir)


def report_partitioned_by_state(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR, out_dir: str | None = None
) -> DataFrame:
    """Publish the report with one folder per state and read it back."""
    rows = report.report_pairs(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), year)
    out_dir = out_dir or workspace.fresh_folder(spark, "report-by-state")
    publish.publish_by_state(rows, out_dir)
    return publish.read_by_state(spark, out_dir)


def report_incremental_by_file(
    spark: SparkSession,
    tables_dir: str,
    year: int = report.DEFAULT_REPORT_YEAR,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Bring the incremental report up to date (each run takes every pending
    payment file, or at most ``max_files``) and return its committed rows."""
    out_dir = out_dir or workspace.fresh_folder(spark, "report-incremental")
    return incremental.run_until_current(
        spark, tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), out_dir, year, max_files
    )


def orders_landing_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the landing batch of order CSV lines into the current orders."""
    current = versions.current_orders(tables.order_rows(spark, tables_dir))
    out_dir = out_dir or workspace.fresh_folder(spark, "orders-upsert")
    return landing.upsert_orders_batch(spark, current, tables.order_csv_lines(spark, tables_dir), out_dir)


def payments_landing_insert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Insert the landing batch's new payments; return target plus inserts."""
    table_dir = table_dir or workspace.fresh_folder(spark, "payments-merged")
    return landing.insert_payments_batch(
        spark, tables.payment_rows(spark, tables_dir), tables.payment_json_lines(spark, tables_dir), table_dir
    )


def payments_daily_partitions(
    spark: SparkSession, tables_dir: str, days: Iterable[dt.date] | None = None, table_dir: str | None = None
) -> DataFrame:
    """Store the payments that landed on ``days`` (default: all) in one folder per
    day, and return the whole stored table."""
    table_dir = table_dir or workspace.fresh_folder(spark, "payments-by-day")
    daily.load_payment_days(tables.payment_rows(spark, tables_dir), table_dir, days)
    return daily.read_payment_days(spark, table_dir)


def daily_report_refresh(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR, out_dir: str | None = None
) -> DataFrame:
    """Merge the landing batch, publish the report anew and list what changed."""
    return daily.refresh_report(
        spark,
        versions.current_orders(tables.order_rows(spark, tables_dir)),
        tables.payment_rows(spark, tables_dir),
        tables.order_csv_lines(spark, tables_dir),
        tables.payment_json_lines(spark, tables_dir),
        out_dir or workspace.fresh_folder(spark, "report-refresh"),
        year,
    )


def payments_layout_migration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The payments in the newer layout, files sent again replacing their copies."""
    out_dir = out_dir or workspace.fresh_folder(spark, "payments-migrated")
    payments, resent = tables.payment_rows(spark, tables_dir), tables.payment_response_rows(spark, tables_dir)
    return upkeep.migrate_payments(payments, resent, out_dir)


def inactive_customer_anonymisation(
    spark: SparkSession,
    tables_dir: str,
    days: int = 365,
    as_of: dt.datetime | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Store the orders in ``table_dir`` and remove the ids of customers who have
    not ordered for ``days``."""
    table_dir = table_dir or workspace.fresh_folder(spark, "stored-orders")
    tables.order_rows(spark, tables_dir).write.parquet(table_dir)
    return upkeep.anonymise_orders(spark, table_dir, days, as_of)


def validate_orders_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every order row with reasons and split clean from quarantined."""
    out_dir = out_dir or workspace.fresh_folder(spark, "orders-quarantine")
    return landing.quarantine_orders(spark, tables.order_rows(spark, tables_dir), out_dir)


def validate_payments_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every payment row with reasons and split clean from quarantined."""
    out_dir = out_dir or workspace.fresh_folder(spark, "payments-quarantine")
    return landing.quarantine_payments(spark, tables.payment_rows(spark, tables_dir), out_dir)


def report_stage_counts(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR, audit_dir: str | None = None
) -> DataFrame:
    """Row counts per stage of a report run, appended to an audit table."""
    audit_dir = audit_dir or workspace.fresh_folder(spark, "stage-counts")
    return audit.record_stage_counts(
        spark, tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), audit_dir, year
    )


# --- streaming ---------------------------------------------------------------


def streaming_report(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR, out_dir: str | None = None
) -> DataFrame:
    """Report rows emitted as the payment feed streams in."""
    out_dir = out_dir or workspace.fresh_folder(spark, "stream-report")
    return stream_jobs.streaming_report(
        spark, tables.table_path(tables_dir, tables.PAYMENT_ROWS), tables.order_rows(spark, tables_dir), out_dir, year
    )


def streaming_method_window_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly attempts and refusals per method over the payment stream."""
    out_dir = out_dir or workspace.fresh_folder(spark, "stream-method-windows")
    payments = tables.table_path(tables_dir, tables.PAYMENT_ROWS)
    return stream_jobs.streaming_method_window_counts(spark, payments, out_dir)


def streaming_payment_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct payment row of the stream once."""
    out_dir = out_dir or workspace.fresh_folder(spark, "stream-dedup")
    return stream_jobs.streaming_payment_dedup(spark, tables.table_path(tables_dir, tables.PAYMENT_ROWS), out_dir)


def streaming_card_testing_alerts(
    spark: SparkSession, tables_dir: str, min_refused: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Card-testing alerts over the payment stream."""
    out_dir = out_dir or workspace.fresh_folder(spark, "stream-alerts")
    return stream_jobs.streaming_card_testing_alerts(
        spark, tables.table_path(tables_dir, tables.PAYMENT_ROWS), out_dir, min_refused
    )


def streaming_payment_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing JSON lines parsed as they stream in, bad lines quarantined."""
    out_dir = out_dir or workspace.fresh_folder(spark, "stream-landing")
    return stream_jobs.streaming_payment_landing(
        spark, tables.table_path(tables_dir, tables.PAYMENT_JSON_LINES), out_dir
    )


def streaming_orders_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current orders table maintained from the order stream."""
    out_dir = out_dir or workspace.fresh_folder(spark, "stream-orders-latest")
    return stream_jobs.streaming_orders_latest(spark, tables.table_path(tables_dir, tables.ORDER_ROWS), out_dir)


def streaming_unpaid_orders(
    spark: SparkSession, tables_dir: str, hours: int = 24, out_dir: str | None = None
) -> DataFrame:
    """Orders without an approved payment in time, from both feeds as streams."""
    return stream_jobs.streaming_unpaid_orders(
        spark,
        tables.table_path(tables_dir, tables.ORDER_ROWS),
        tables.table_path(tables_dir, tables.PAYMENT_ROWS),
        out_dir or workspace.fresh_folder(spark, "stream-unpaid"),
        hours,
    )


# --- models -------------------------------------------------------------------


def fraud_verdict_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probability of newer payments from a model of older ones."""
    return classifiers.fraud_verdict_classifier(
        tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir)
    )


def refusal_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of refusal of newer payment attempts from a model of older ones."""
    return classifiers.refusal_probability_model(
        tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir)
    )


def payment_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment with its customer's payment history just before it."""
    return payment_history.payment_history_features(
        tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir)
    )


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Customers clustered by ordering and payment behaviour."""
    return segments.customer_segments(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), k)


def payment_amount_outliers(spark: SparkSession, tables_dir: str, z: float = 4.0) -> DataFrame:
    """Payment amounts far from the usual amount of their method."""
    return segments.payment_amount_outliers(tables.payment_rows(spark, tables_dir), z)


# --- single operators over whole tables -------------------------------------------


def scan_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table read through the generic declared-schema reader."""
    return files.read_declared(
        spark, tables.table_path(tables_dir, tables.ORDER_ROWS), "parquet", stream_jobs.ORDER_ROWS_SCHEMA
    )


def cast_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit price text with its decimal(12,2) reading."""
    raw = tables.order_rows(spark, tables_dir)
    return raw.select(F.col("VALOR_UNITARIO").alias("text"), functions.money(F.col("VALOR_UNITARIO")).alias("value"))


def cast_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quantity text with its int reading."""
    raw = tables.order_rows(spark, tables_dir)
    return raw.select(F.col("QUANTIDADE").alias("text"), functions.quantity(F.col("QUANTIDADE")).alias("value"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every creation time text with its UTC instant."""
    raw = tables.order_rows(spark, tables_dir)
    value = functions.wall_clock_utc(F.col("DATA_CRIACAO"))
    return raw.select(F.col("DATA_CRIACAO").alias("text"), value.alias("value"))


def order_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row's price and quantity texts with the rounded total."""
    raw = tables.order_rows(spark, tables_dir)
    total = functions.order_total(functions.money(F.col("VALOR_UNITARIO")), functions.quantity(F.col("QUANTIDADE")))
    return raw.select("VALOR_UNITARIO", "QUANTIDADE", total.alias("order_total"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status text with spaces trimmed and lower-cased."""
    raw = tables.payment_rows(spark, tables_dir)
    return raw.select(F.col("status").alias("text"), functions.normalize_text(F.col("status")).alias("value"))


def parse_status_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status text with its three-valued reading."""
    raw = tables.payment_rows(spark, tables_dir)
    return raw.select(F.col("status").alias("text"), functions.status_flag(F.col("status")).alias("value"))


def extract_fraud_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment's raw verdict text lifted out of the fraud assessment."""
    raw = tables.payment_rows(spark, tables_dir)
    return raw.select(functions.fraud_verdict(F.col("avaliacao_fraude")).alias("fraud_flag"))


def coerce_fraud_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every verdict text with its strict boolean reading."""
    raw = tables.payment_rows(spark, tables_dir)
    verdict = functions.fraud_verdict(F.col("avaliacao_fraude"))
    return raw.select(verdict.alias("text"), functions.verdict_boolean_strict(verdict).alias("value"))


def extract_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every creation time with its UTC calendar year."""
    raw = tables.order_rows(spark, tables_dir)
    ts = functions.wall_clock_utc(F.col("DATA_CRIACAO"))
    return raw.select(ts.alias("order_date"), functions.utc_year(ts).alias("year"))


def report_projection(spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """The report's five columns over the joined pairs, before sorting."""
    return report.report_pairs(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir), year)


def report_published_names(spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """The sorted report under the names it carries on disk."""
    return refused_legitimate_report(spark, tables_dir, year).transform(report.publish_names)


def sink_report_parquet(
    spark: SparkSession, tables_dir: str, year: int = report.DEFAULT_REPORT_YEAR, out_dir: str | None = None
) -> DataFrame:
    """Publish the sorted report as Snappy Parquet and read it back."""
    out_dir = out_dir or workspace.fresh_folder(spark, "report-parquet")
    files.write_report_parquet(report_published_names(spark, tables_dir, year), out_dir)
    return spark.read.schema(publish.PUBLISHED_SCHEMA).parquet(out_dir)


def state_verdict_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of refused payments judged legitimate per state and month."""
    return summaries.state_verdict_drift(tables.order_rows(spark, tables_dir), tables.payment_rows(spark, tables_dir))


def payment_retry_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What happened to each order from its first refused payment on."""
    return attempts.payment_retry_funnel(tables.payment_rows(spark, tables_dir))


def method_recovery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery after a first legitimate refusal, per payment method."""
    return attempts.method_recovery_rate(tables.payment_rows(spark, tables_dir))


def attempt_gap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive payment attempts per method pair."""
    return attempts.attempt_gap_profile(tables.payment_rows(spark, tables_dir))
