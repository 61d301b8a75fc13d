"""The refused-but-legitimate report on small hand-built feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from feeds import orders, payments
from paylens import schemas as S
from paylens.operators import report


def ids(df):
    return [r.order_id for r in df.collect()]


def test_a_payment_counts_if_refused_and_judged_legitimate(spark):
    verdicts = {"71": ("false", "no"), "72": (" FALSE ", "0"), "73": ("false", "yes"), "74": ("true", "no"), "75": ("0", "no")}
    o = orders(spark, *[{"ID_PEDIDO": i} for i in verdicts])
    p = payments(spark, *[{"id_pedido": i, "status": s, "fraude": f} for i, (s, f) in verdicts.items()])
    assert sorted(ids(report.refused_legitimate_report(o, p))) == ["71", "72"]


def test_the_year_runs_from_its_first_to_its_last_second(spark):
    times = ["2023-12-31T23:59:59", "2024-01-01T00:00:00", "2024-02-29T13:05:00", "2024-12-31T23:59:59", "2025-01-01T00:00:00"]
    o = orders(spark, *[{"ID_PEDIDO": f"{n}", "DATA_CRIACAO": t, "UF": "ZYXWV"[n]} for n, t in enumerate(times)])
    p = payments(spark, *[{"id_pedido": f"{n}"} for n in range(len(times))])
    assert ids(report.refused_legitimate_report(o, p, 2024)) == ["3", "2", "1"]


@pytest.mark.parametrize("text", ["09/01/2025 10:00", " 2025-01-09T10:00:00"])
def test_a_malformed_creation_time_fails_the_report(spark, text):
    o = orders(spark, {"DATA_CRIACAO": text})
    with pytest.raises(Exception, match="(?i)time|date|parse"):
        report.refused_legitimate_report(o, payments(spark, {})).collect()


def test_the_total_is_the_orders_own(spark):
    o = orders(spark, {"VALOR_UNITARIO": "7.45", "QUANTIDADE": "6"})
    p = payments(spark, {"valor_pagamento": "12.99"})
    assert report.refused_legitimate_report(o, p).collect()[0].order_total == Decimal("44.70")


def test_columns_and_their_order(spark):
    df = report.refused_legitimate_report(orders(spark, {}), payments(spark, {}))
    assert df.columns == ["order_id", "state", "payment_method", "order_total", "order_date"]
    assert dict(df.dtypes)["order_total"] == "decimal(12,2)"
    assert dict(df.dtypes)["order_date"] == "timestamp"


def test_rows_ascend_by_state_method_and_date(spark):
    o = orders(
        spark,
        {"ID_PEDIDO": "1", "UF": "SP", "DATA_CRIACAO": "2025-03-01T00:00:00"},
        {"ID_PEDIDO": "2", "UF": "RJ"},
        {"ID_PEDIDO": "3", "UF": "SP", "DATA_CRIACAO": "2025-02-01T00:00:00"},
        {"ID_PEDIDO": "4", "UF": None},
        {"ID_PEDIDO": "5", "UF": "SP", "DATA_CRIACAO": "2025-01-01T00:00:00"},
    )
    p = payments(
        spark,
        {"id_pedido": "1", "forma_pagamento": "pix"},
        {"id_pedido": "2", "forma_pagamento": "credit_card"},
        {"id_pedido": "3", "forma_pagamento": "pix"},
        {"id_pedido": "4", "forma_pagamento": "pix"},
        {"id_pedido": "5", "forma_pagamento": "credit_card"},
    )
    # NULL state first, then RJ; within SP credit_card before pix, then by date.
    assert ids(report.refused_legitimate_report(o, p)) == ["4", "2", "5", "3", "1"]


def test_price_is_rounded_half_away_from_zero_before_multiplying(spark):
    o = orders(spark, {"VALOR_UNITARIO": "3.335", "QUANTIDADE": "3"}, {"ID_PEDIDO": "2", "VALOR_UNITARIO": "-1.005", "QUANTIDADE": "1"})
    p = payments(spark, {"id_pedido": "1"}, {"id_pedido": "2"})
    totals = {r.order_id: r.order_total for r in report.refused_legitimate_report(o, p).collect()}
    assert totals == {"1": Decimal("10.02"), "2": Decimal("-1.01")}


def test_total_beyond_the_money_type_fails(spark):
    o = orders(spark, {"VALOR_UNITARIO": "9999999999.99", "QUANTIDADE": "2"})
    with pytest.raises(Exception, match="order total"):
        report.refused_legitimate_report(o, payments(spark, {})).collect()


@pytest.mark.parametrize("column,text,what", [("VALOR_UNITARIO", "1,50", "decimal"), ("QUANTIDADE", "2.0", "int")])
def test_malformed_numbers_fail(spark, column, text, what):
    o = orders(spark, {column: text})
    with pytest.raises(Exception, match=f"cannot read {what}"):
        report.refused_legitimate_report(o, payments(spark, {})).collect()


@pytest.mark.parametrize(
    "text", ["2025-01-09 10:00:00", "2025-01-09", "2025-01-09T10:00:00.5", "2025-01-09T10:00:00Z", "2025-02-30T10:00:00"]
)
def test_malformed_creation_times_fail(spark, text):
    o = orders(spark, {"DATA_CRIACAO": text})
    with pytest.raises(Exception, match="cannot read timestamp"):
        report.refused_legitimate_report(o, payments(spark, {})).collect()


def test_null_price_and_negative_quantity_keep_their_rows(spark):
    o = orders(spark, {"ID_PEDIDO": "1", "VALOR_UNITARIO": None}, {"ID_PEDIDO": "2", "QUANTIDADE": "-2"})
    p = payments(spark, {"id_pedido": "1"}, {"id_pedido": "2"})
    totals = {r.order_id: r.order_total for r in report.refused_legitimate_report(o, p).collect()}
    assert totals == {"1": None, "2": Decimal("-25.00")}


def test_status_and_verdict_spellings(spark):
    o = orders(spark, *[{"ID_PEDIDO": str(i)} for i in range(1, 10)])
    p = payments(
        spark,
        {"id_pedido": "1", "status": " FALSE "},
        {"id_pedido": "2", "status": "0"},
        {"id_pedido": "3", "status": "\tfalse"},
        {"id_pedido": "4", "status": None},
        {"id_pedido": "5", "fraude": "0"},
        {"id_pedido": "6", "fraude": " No"},
        {"id_pedido": "7", "fraude": "\tf"},
        {"id_pedido": "8", "fraude": "yes"},
        {"id_pedido": "9", "assessment": None},
    )
    assert sorted(ids(report.refused_legitimate_report(o, p))) == ["1", "5", "6", "7"]


@pytest.mark.parametrize("verdict", ["nao", ""])
def test_unreadable_verdict_fails(spark, verdict):
    p = payments(spark, {"fraude": verdict})
    with pytest.raises(Exception, match="fraud verdict"):
        report.refused_legitimate_report(orders(spark, {}), p).collect()


def test_each_qualifying_payment_gives_a_row_with_the_full_total(spark):
    p = payments(spark, {"forma_pagamento": "pix"}, {"forma_pagamento": "credit_card"}, {"status": "true"})
    rows = report.refused_legitimate_report(orders(spark, {}), p).collect()
    assert [r.order_total for r in rows] == [Decimal("100.00"), Decimal("100.00")]


def test_ids_match_as_raw_text(spark):
    o = orders(spark, {"ID_PEDIDO": "1"}, {"ID_PEDIDO": None}, {"ID_PEDIDO": "7"})
    p = payments(spark, {"id_pedido": "01"}, {"id_pedido": "1 "}, {"id_pedido": None}, {"id_pedido": "8"})
    assert report.refused_legitimate_report(o, p).count() == 0


def test_year_is_the_orders_and_a_parameter(spark):
    o = orders(spark, {"ID_PEDIDO": "1"}, {"ID_PEDIDO": "2", "DATA_CRIACAO": "2024-11-02T08:00:00"}, {"ID_PEDIDO": "3", "DATA_CRIACAO": None})
    p = payments(spark, {"id_pedido": "1", "data_processamento": "2026-01-02T00:00:00"}, {"id_pedido": "2"}, {"id_pedido": "3"})
    assert ids(report.refused_legitimate_report(o, p)) == ["1"]
    assert ids(report.refused_legitimate_report(o, p, year=2024)) == ["2"]


def test_unparseable_processing_time_does_not_fail_the_report(spark):
    p = payments(spark, {"data_processamento": "yesterday"})
    assert report.refused_legitimate_report(orders(spark, {}), p).count() == 1


def test_order_summary_collapses_report_rows(spark):
    o = orders(spark, {"ID_PEDIDO": "1"}, {"ID_PEDIDO": "1", "UF": "RJ", "QUANTIDADE": "3"})
    p = payments(spark, {"id_pedido": "1"}, {"id_pedido": "1"})
    pairs = report.report_pairs(o, p)
    summary = report.report_order_summary(pairs).collect()
    assert summary == [
        Row(
            order_id="1",
            report_rows=4,
            versions=2,
            max_order_total=Decimal("100.00"),
            first_order_date=dt.datetime(2025, 8, 21, 16, 42, 7),
        )
    ]


def test_published_names(spark):
    df = report.refused_legitimate_report(orders(spark, {}), payments(spark, {})).transform(report.publish_names)
    assert df.columns == ["id_pedido", "UF", "forma_pagamento", "valor_total", "data_pedido"]


def test_the_report_runs_without_python_workers(spark, small_dir):
    from paylens import catalog

    plan = catalog.refused_legitimate_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_rows_with_equal_sort_keys_spread_over_tasks(spark):
    # One busy order has every payment, each at its own time.
    order = orders(spark, {S.ORDER_ID: "1", S.CREATED_AT: "2025-03-04T05:06:07"})
    times = F.date_format(F.timestamp_seconds(F.lit(1740000000) + F.col("n")), "yyyy-MM-dd'T'HH:mm:ss")
    payment = payments(spark, {S.PAYMENT_ORDER_ID: "1", S.STATUS: "false", "fraude": "false"})
    many = payment.crossJoin(spark.range(4000).toDF("n")).withColumn(S.PROCESSED_AT, times).drop("n")
    rows = report.refused_legitimate_report(order, many)
    assert rows.columns == S.REPORT_COLUMNS
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in rows.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(sizes) == 4000
    assert max(sizes) < 2000
