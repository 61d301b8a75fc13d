"""Order histories, follow-ups and daily runs over small feeds made up for each
case."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

import feeds
from paylens import schemas as S
from paylens.operators import followup, history, matching, report, versions
from paylens.plans import daily, upkeep


def landed(day: str) -> str:
    return f"landing/orders/dt={day}/part-0.csv.gz"


# --- versions ------------------------------------------------------------------


def test_versions_merge_equal_days_and_reopen_returning_contents(spark):
    days = [("2025-01-01", "2"), ("2025-01-03", "2"), ("2025-01-05", None), ("2025-01-06", None), ("2025-02-01", "2")]
    rows = [{S.QUANTITY: q, S.SOURCE_FILE: landed(day)} for day, q in reversed(days)]
    rows += [rows[0], {S.ORDER_ID: None}, {S.ORDER_ID: "2", S.SOURCE_FILE: landed("2025-01-02")}]
    found = history.order_version_history(feeds.orders(spark, *rows))
    of_first = sorted((r.version, r[S.QUANTITY], str(r.valid_from), str(r.valid_to)) for r in found.collect() if r[S.ORDER_ID] == "1")
    assert of_first == [
        (1, "2", "2025-01-01", "2025-01-05"),
        (2, None, "2025-01-05", "2025-02-01"),
        (3, "2", "2025-02-01", "None"),
    ]

    def standing(day: int) -> list:
        return sorted((r[S.ORDER_ID], r[S.QUANTITY]) for r in history.orders_as_of(found, dt.date(2025, 1, day)).collect())

    assert standing(1) == [("1", "2")] and standing(4) == [("1", "2"), ("2", "8")] and standing(5) == [("1", None), ("2", "8")]


def test_past_report_is_rebuilt_from_the_history(spark, tiny_dir):
    orders = spark.read.parquet(f"{tiny_dir}/order_rows.parquet")
    payments = spark.read.parquet(f"{tiny_dir}/payment_rows.parquet")
    landed_by_then = orders.where("regexp_extract(source_file, 'dt=(.{10})', 1) <= '2025-06-30'")
    expected = report.report_pairs(versions.current_orders(landed_by_then), payments)
    then = history.orders_as_of(history.order_version_history(orders), dt.date(2025, 6, 30))
    rebuilt = report.report_pairs(then, payments)
    assert expected.count() and Counter(expected.collect()) == Counter(rebuilt.collect())


# --- follow-ups ---------------------------------------------------------------------


def test_settlement_reads_both_amount_formats_and_counts_redeliveries_once(spark):
    paid = {S.STATUS: " TRUE ", S.PAYMENT_AMOUNT: "R$ 1.234,56"}
    again = [{**paid, S.SOURCE_FILE: "landing/payments/dt=2025-09-01/part-1.json"}, {**paid, "assessment": None}]
    # A NULL assessment is not the same as one of NULL fields.
    again += [{**paid, "fraude": None, "score": None}, {**paid, S.PAYMENT_AMOUNT: "-10.50"}]
    odd = [{**paid, S.PAYMENT_AMOUNT: text} for text in (None, "", "1.23", "12,34.56", "R$  5.00", "1234", "0,99", "1.2345,00")]
    payments = feeds.payments(spark, paid, *again, *odd, {**paid, S.STATUS: "1"}, {**paid, S.PAYMENT_ORDER_ID: None})
    orders = feeds.orders(spark, {}, {S.ORDER_ID: "2"}, {S.ORDER_ID: "3", S.QUANTITY: None})
    found = {r.order_id: tuple(r)[1:] for r in followup.order_settlement(orders, payments).collect()}
    total = 3 * Decimal("1234.56") - Decimal("10.50") + Decimal("1.23") + Decimal("0.99")
    assert found == {
        "1": (Decimal("100.00"), 12, 6, total, Decimal("100.00") - total),
        "2": (Decimal("100.00"), 0, 0, 0, Decimal("100.00")),
        "3": (None, 0, 0, 0, None),
    }


def test_returning_customers_equal_a_search_of_all_orders(spark):
    start = dt.datetime(2025, 1, 1)
    hours = [0, 0, 1, 30, 24 * 90, 24 * 90 + 1, 24 * 200, 24 * 290, 24 * 290, 24 * 300, 24 * 391]
    placed = [(str(n), str(n % 2 if n > 4 else 0), start + dt.timedelta(hours=h)) for n, h in enumerate(hours)]
    orders = feeds.orders(
        spark,
        *({S.ORDER_ID: i, S.CUSTOMER_ID: c, S.CREATED_AT: t.isoformat()} for i, c, t in placed),
        {S.ORDER_ID: "97", S.CUSTOMER_ID: None},
        {S.ORDER_ID: "98", S.CREATED_AT: None},
    )
    last = max(t for *_, t in placed) - dt.timedelta(days=90)
    expected = {}
    for i, customer, at in placed:
        if at <= last:
            outcome = {"0": "approved", "1": "refused_legitimate"}.get(i, "other")
            back = any(c == customer and at < t <= at + dt.timedelta(days=90) for _, c, t in placed)
            orders_before, returned = expected.get(outcome, (0, 0))
            expected[outcome] = (orders_before + 1, returned + back)
    payments = feeds.payments(spark, {S.PAYMENT_ORDER_ID: "0"}, {S.PAYMENT_ORDER_ID: "0", S.STATUS: "true"}, {}, {S.PAYMENT_ORDER_ID: "2", "fraude": "yes"})
    found = {r.outcome: (r.orders, r.returned) for r in followup.repeat_purchases(orders, payments).collect()}
    assert found == expected and 0 < expected["other"][1] < expected["other"][0]


def test_missed_pairs_name_their_causes(spark):
    orders = feeds.orders(spark, {S.ORDER_ID: "12"}, {S.ORDER_ID: "00"}, {S.ORDER_ID: "12", S.CREATED_AT: "2024-12-31T23:59:59"})
    cases = {("12", "false"): None, ("012", "false"): ["order_id"], ("12", "\tfalse"): ["status"], (" 12\t", "0"): ["order_id", "status"]}
    ignored = [("12", "true"), ("12", "refused"), ("", "false"), ("0", "false"), (None, "false"), ("13", "false")]
    payments = feeds.payments(spark, *({S.PAYMENT_ORDER_ID: i, S.STATUS: s} for i, s in [*cases, *ignored]))
    found = {(r.raw_payment_id, r.raw_status): r.causes for r in followup.missed_by_formatting(orders, payments).collect()}
    assert found == {case: causes for case, causes in cases.items() if causes}


def test_matched_payments_equal_a_search_of_all_pairs(spark):
    start = dt.datetime(2025, 1, 30)
    placed = {"10": 0, "11": 0, "12": 100, "13": 172, "14": 300, "15": 301, "16": 500, "17": None}
    paid = [0, 72, 72.001, 99, 172, 244, 373, 572, None]

    def text(hours: float | None) -> str | None:
        return None if hours is None else (start + dt.timedelta(seconds=round(hours * 3600))).isoformat()

    orders = feeds.orders(spark, *({S.ORDER_ID: i, S.CREATED_AT: text(h)} for i, h in placed.items()), {S.ORDER_ID: "18", S.QUANTITY: "7", S.CREATED_AT: text(510)})
    approved = {S.STATUS: "true"}
    unknown = [{**approved, S.PAYMENT_ORDER_ID: f"9{n}" if n % 2 else None, S.PROCESSED_AT: text(h)} for n, h in enumerate(paid)]
    # Order 11 is paid under an untidy id, and one payment came twice.
    others = [{**approved, S.PAYMENT_ORDER_ID: "011 "}, {**unknown[3], S.SOURCE_FILE: "again"}, {**unknown[0], S.STATUS: "false"}]
    others += [{**approved, S.PAYMENT_ORDER_ID: "99", S.PAYMENT_AMOUNT: a, S.PROCESSED_AT: text(582)} for a in (None, "R$ 87,50")]
    expected = []
    open_orders = [(i, h, Decimal(100)) for i, h in placed.items() if h is not None and i != "11"] + [("18", 510, Decimal("87.5"))]
    asked = [(h, Decimal(100)) for h in paid] + [(582, None), (582, Decimal("87.5"))]
    pairs = [
        (n, i) for n, (at, amount) in enumerate(asked) for i, h, total in open_orders if at is not None and amount == total and 0 <= round(at * 3600) - h * 3600 <= 72 * 3600
    ]
    for n, (at, amount) in enumerate(asked):
        fitting = [i for m, i in pairs if m == n]
        alone = len(fitting) == 1 and sum(i == fitting[0] for _, i in pairs) == 1
        expected.append((text(at), amount, len(fitting), fitting[0] if alone else None))
    found = matching.match_unassigned(orders, feeds.payments(spark, *unknown, *others)).collect()
    assert Counter((r.processed_at and r.processed_at.isoformat(), r.amount, r.candidates, r.order_id) for r in found) == Counter(expected)
    assert {order for *_, order in expected} == {None, "15", "16", "18"} and {n for *_, n, _ in expected} == {0, 1, 2}


# --- daily runs --------------------------------------------------------------------------


def test_reloading_a_day_replaces_only_its_folder(spark, tmp_path):
    table, days = str(tmp_path / "payments"), [dt.date(2025, 8, d) for d in (20, 21, 22)]

    def on(day: dt.date, *amounts: str) -> list[dict]:
        return [{S.PAYMENT_AMOUNT: a, S.SOURCE_FILE: f"landing/payments/dt={day}/part-0.json"} for a in amounts]

    first = feeds.payments(spark, *on(days[0], "1", "1"), *on(days[1], "2"), *on(days[2], "3"))
    daily.load_payment_days(first, table, days[:2])
    daily.load_payment_days(first, table, days[2:])
    kept = {name: os.stat(f"{table}/landing_day={days[0]}/{name}").st_mtime_ns for name in os.listdir(f"{table}/landing_day={days[0]}")}
    second = feeds.payments(spark, *on(days[0], "9"), *on(days[1], "4", "5"), *on(dt.date(2025, 8, 25), "6"))
    daily.load_payment_days(second, table, days[1:])
    found = Counter((r.landing_day.day, r.valor_pagamento) for r in daily.read_payment_days(spark, table).collect())
    assert found == {(20, "1"): 2, (21, "4"): 1, (21, "5"): 1}
    assert kept == {name: os.stat(f"{table}/landing_day={days[0]}/{name}").st_mtime_ns for name in kept}
    daily.load_payment_days(second, table)
    assert {r.landing_day.day for r in daily.read_payment_days(spark, table).collect()} == {20, 21, 25}


def test_refresh_lists_changes_once(spark, tmp_path):
    header = (landed("2025-09-01"), 1, ";".join(S.ORDER_FEED_COLUMNS))
    lines = [header, (header[0], 2, "1;lamp;12.50;2;2025-08-21T16:42:07;SP;7"), (header[0], 3, "5;lamp;1.00;1;2025-08-21T16:42:07;;7")]
    order_lines = spark.createDataFrame(lines, "source_file string, line_number long, line string")
    # One payment of a new order, delivered twice, and one that is known.
    new = '{"avaliacao_fraude":{"fraude":"no","score":"1"},"forma_pagamento":"pix","id_pedido":"5","status":"false"}'
    known = (
        '{"avaliacao_fraude":{"fraude":"false","score":"34"},"data_processamento":"2025-08-22T07:15:33",'
        '"forma_pagamento":"credit_card","id_pedido":"1","status":"false","valor_pagamento":"100.00"}'
    )
    payment_lines = spark.createDataFrame([("p", n, line) for n, line in enumerate([new, new, known, "{"], 1)], order_lines.schema)
    orders, payments = feeds.orders(spark, {}, {S.ORDER_ID: "2"}), feeds.payments(spark, {}, {}, {S.PAYMENT_ORDER_ID: "2"})

    def refresh(orders, payments, name: str) -> dict:
        changes = daily.refresh_report(spark, orders, payments, order_lines, payment_lines, str(tmp_path / name)).collect()
        return {(r.order_id, r.state, r.payment_method, r.order_total): (r.copies_before, r.copies_after) for r in changes}

    assert refresh(orders, payments, "first") == {
        ("1", "SP", "credit_card", Decimal("100.00")): (2, 0),
        ("1", "SP", "credit_card", Decimal("25.00")): (0, 2),
        ("5", None, "pix", Decimal("1.00")): (0, 1),
    }
    merged = [spark.read.parquet(str(tmp_path / "first" / name)) for name in ("orders", "payments")]
    assert refresh(*merged, "second") == {}
    assert spark.read.parquet(str(tmp_path / "second" / "report")).count() == 4


# --- upkeep --------------------------------------------------------------------------------


def test_migration_takes_resent_files_whole_and_only_once(spark, tmp_path):
    kept, sent_again = {S.SOURCE_FILE: "a", "assessment": None}, {S.SOURCE_FILE: "b"}
    payments = feeds.payments(spark, kept, kept, sent_again, sent_again, sent_again)
    resent = feeds.payments(spark, {**sent_again, S.STATUS: "true"}, {S.SOURCE_FILE: "c", "fraude": None, "score": None})
    resent = resent.withColumn(S.RESPONSE_CODE, F.lit("A00"))
    once = upkeep.migrate_payments(payments, resent, str(tmp_path / "once"))
    found = Counter((r.source_file, r.status, r.codigo_resposta, r.avaliacao_fraude is None) for r in once.collect())
    assert found == {("a", "false", None, True): 2, ("b", "true", "A00", False): 1, ("c", "false", "A00", False): 1}
    twice = upkeep.migrate_payments(once, resent, str(tmp_path / "twice"))
    assert Counter(twice.collect()) == Counter(once.collect())


def test_inactive_customers_leave_every_stored_file(spark, tmp_path):
    table = str(tmp_path / "orders")
    times = {"gone": "2024-01-01T00:00:00", "edge": "2024-08-21T16:42:07", "late": "2025-08-21T16:42:07", "undated": None}
    rows = [{S.CUSTOMER_ID: c, S.CREATED_AT: t, S.ORDER_ID: c} for c, t in times.items()]
    back = [{S.CUSTOMER_ID: "back", S.CREATED_AT: t} for t in (times["gone"], times["late"])]
    before = feeds.orders(spark, *rows, *back, rows[0], {S.CUSTOMER_ID: None})
    before.write.parquet(table)
    expected = Counter(tuple(None if value == "gone" and n == 6 else value for n, value in enumerate(row)) for row in before.collect())
    for _ in range(2):
        assert Counter(map(tuple, upkeep.anonymise_orders(spark, table).collect())) == expected
    everything = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path))
    assert everything.count() == 8 and everything.where("ID_CLIENTE = 'gone'").count() == 0
