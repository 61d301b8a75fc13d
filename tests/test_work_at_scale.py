"""Steps that keep little in memory or shuffle little, whatever the feeds' size; the
rows are made up for each case."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

import feeds
from paylens import schemas as S
from paylens.models.payment_history import payment_history_features
from paylens.operators import history, linkage
from paylens.plans import landing


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark):
    """Joins as Spark plans them where no side can be broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_quarantine_writes_both_tables_without_sorting(spark, tmp_path, monkeypatch):
    limits, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args, **named: (limits.append(spark.conf.get(landing.OPEN_FILES)), write(*args, **named))
    )
    before = spark.conf.get(landing.OPEN_FILES)
    rows = feeds.payments(spark, {}, {S.STATUS: "?"}, {}, {S.STATUS: None}).coalesce(1)
    found = landing.quarantine_payments(spark, rows, str(tmp_path / "out"))
    assert sorted(r.valid for r in found.collect()) == [False, False, True, True]
    assert limits == ["2"] and spark.conf.get(landing.OPEN_FILES) == before


def test_orphans_are_told_by_order_id_before_whole_payments_move(spark, large):
    orders = feeds.orders(spark, {S.ORDER_ID: "7"}, {S.ORDER_ID: "8"}, {S.ORDER_ID: None})
    ids = ["7", "8", " 08", " 08", "9", None, None, ""]
    found = linkage.orphan_payments(orders, feeds.payments(spark, *[{S.PAYMENT_ORDER_ID: i} for i in ids]))
    salted = [line for line in plan(found).splitlines() if "Sort [" in line and "_salt" in line]
    assert len(salted) == 2
    assert sorted((r[S.PAYMENT_ORDER_ID] or "", r.reason) for r in found.collect()) == [
        ("", "null_id"), ("", "null_id"), ("", "unknown"), (" 08", "format_mismatch"), (" 08", "format_mismatch"), ("9", "unknown")
    ]


def test_attempts_of_a_payment_history_are_worked_out_once(spark):
    found = payment_history_features(feeds.orders(spark, {}), feeds.payments(spark, {}, {}, {S.PROCESSED_AT: "2025-08-22T08:15:33"}))
    assert sorted((r.attempts_before, r.seconds_since_last) for r in found.collect()) == [(0, None), (1, 3600)]
    assert all("customer-payments" in name for name in found.inputFiles()) and found.inputFiles()


def landed(day: int, quantity: str, order_id: str) -> dict:
    return {S.ORDER_ID: order_id, S.QUANTITY: quantity, S.SOURCE_FILE: f"landing/orders/dt=2025-01-{day:02d}/part-0.csv.gz"}


@pytest.mark.parametrize("copies, sorts", [(1, 1), (9, 2)])
def test_history_sorts_few_rows_a_task_and_each_row_once(spark, monkeypatch, copies, sorts):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 4)
    rows = [landed(day, quantity, "1") for day, quantity in [(1, "2"), (1, "3"), (5, "4")]] * copies
    rows += [landed(2, "8", str(order_id)) for order_id in range(2, 11)]
    found = history.order_version_history(feeds.orders(spark, *rows, {S.ORDER_ID: None}))
    # An id with more rows than a task should hold is reduced in parts first.
    assert plan(found).count("Sort [") == sorts
    assert f", {-(-len(rows) // 4)}), REPARTITION_BY_NUM" in plan(found)
    versions = sorted((int(r[S.ORDER_ID]), r.version, r[S.QUANTITY], r.valid_from.day) for r in found.collect())
    assert versions == [(1, 1, "3", 1), (1, 2, "4", 5)] + [(order_id, 1, "8", 2) for order_id in range(2, 11)]


def test_month_ends_repeat_only_versions_that_met_their_payments(spark, large):
    orders = feeds.orders(spark, {S.SOURCE_FILE: "dt=2025-08-21/a"}, {S.QUANTITY: "4", S.SOURCE_FILE: "dt=2025-10-02/a"})
    paid = [{S.SOURCE_FILE: f"dt=2025-{day}/a"} for day in ("07-30", "09-01", "09-02", "10-03")]
    found = history.report_month_ends(orders, feeds.payments(spark, *paid, {S.SOURCE_FILE: "no day"}, {S.PAYMENT_ORDER_ID: "2"}))
    # Lines above the join in the plan work on its result.
    assert plan(found).index("explode(") < plan(found).index("SortMergeJoin")
    figures = sorted((r.cutoff.month, r.pairs, r.orders, str(r.value)) for r in found.collect())
    assert figures == [(8, 1, 1, "100.00"), (9, 3, 1, "100.00"), (10, 4, 1, "50.00")]
