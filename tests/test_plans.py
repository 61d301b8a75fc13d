"""Jobs that write tables: save modes, the per-state publish, incremental
runs with restarts, landing merges, quarantines and audit counts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feeds import orders, payments
from oracle import normalise
from paylens import schemas as S
from paylens import catalog
from paylens.operators import report, versions
from paylens.plans import audit, incremental, landing, publish


@pytest.fixture(scope="module")
def small_report(spark, small_dir):
    return catalog.refused_legitimate_report(spark, small_dir)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
@pytest.mark.parametrize("mode,copies", [("overwrite", 1), ("append", 2), ("ignore", 1), ("errorifexists", 1)])
def test_save_modes(spark, small_dir, tmp_path, fmt, mode, copies):
    out = str(tmp_path / "out")
    result = catalog.report_save_modes(spark, small_dir, fmt, mode, out_dir=out)
    expected = normalise(catalog.refused_legitimate_report(spark, small_dir).collect())
    got = normalise(result.collect())
    assert got == Counter({k: v * copies for k, v in expected.items()})
    assert result.dtypes == [
        ("order_id", "string"), ("state", "string"), ("payment_method", "string"),
        ("order_total", "decimal(12,2)"), ("order_date", "timestamp"),
    ]


def test_second_write_is_refused_under_errorifexists(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    assert publish.write_twice(df, str(tmp_path / "e"), "parquet", "errorifexists") is False
    assert publish.write_twice(df, str(tmp_path / "o"), "parquet", "overwrite") is True


def test_empty_report_writes_a_readable_schema(spark, tmp_path):
    empty = report.refused_legitimate_report(orders(spark, {"DATA_CRIACAO": "2020-01-01T00:00:00"}), payments(spark, {}))
    out = str(tmp_path / "empty")
    publish.write_twice(empty, out, "parquet", "overwrite")
    back = spark.read.parquet(out)
    assert back.count() == 0 and back.columns == empty.columns


def test_partitioned_publish(spark, small_dir, tmp_path):
    out = str(tmp_path / "by_state")
    back = catalog.report_partitioned_by_state(spark, small_dir, out_dir=out)
    expected = catalog.refused_legitimate_report(spark, small_dir).transform(report.publish_names)
    assert normalise(back.collect()) == normalise(expected.collect())
    states = {r.UF for r in expected.select("UF").distinct().collect()}
    folders = [d for d in os.listdir(out) if d.startswith("state=")]
    assert len(folders) == len(states)
    # Within each folder, rows taken in part-file name order ascend by method then date.
    for folder in folders:
        part_files = sorted(f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".parquet"))
        keys = []
        for name in part_files:
            rows = spark.read.parquet(os.path.join(out, folder, name)).collect()
            keys += [(r.forma_pagamento is not None, r.forma_pagamento or "", r.data_pedido) for r in rows]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] is not None, k[2] or 0))
    # A second run replaces the folder.
    catalog.report_partitioned_by_state(spark, small_dir, out_dir=out)
    assert publish.read_by_state(spark, out).count() == expected.count()


def test_incremental_runs_survive_a_stop_and_rerun(spark, small_dir, tmp_path):
    from paylens import tables

    out = str(tmp_path / "incr")
    o, p = tables.order_rows(spark, small_dir), tables.payment_rows(spark, small_dir)
    assert incremental.run_once(spark, o, p, out, max_files=500)
    # A run that dies before recording its files leaves nothing visible.
    assert incremental.run_once(spark, o, p, out, max_files=700, commit=False)
    result = incremental.run_until_current(spark, o, p, out, max_files=900)
    assert not incremental.run_once(spark, o, p, out)
    expected = report.report_pairs(o, p, payment_extra=("source_file",))
    assert normalise(result.collect()) == normalise(expected.collect())


def test_orders_upsert_is_idempotent(spark, small_dir, tmp_path):
    from paylens import tables

    lines = tables.order_csv_lines(spark, small_dir)
    first = catalog.orders_landing_upsert(spark, small_dir, out_dir=str(tmp_path / "u1"))
    again = landing.upsert_orders_batch(spark, first, lines, str(tmp_path / "u2"))
    assert normalise(first.collect()) == normalise(again.collect())
    assert first.groupBy("ID_PEDIDO").count().where("count > 1").count() == 0


def test_upsert_takes_the_newest_batch_line_whole(spark):
    current = versions.current_orders(orders(spark, {"ID_PEDIDO": "1", "UF": "SP"}, {"ID_PEDIDO": "2"}))
    header = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"
    lines = spark.createDataFrame(
        [
            ("b/dt=2026-03-01/a.csv.gz", 1, header),
            ("b/dt=2026-03-01/a.csv.gz", 2, "1;mesa;9.00;1;2026-03-01T00:00:00;RJ;5"),
            ("b/dt=2026-03-01/a.csv.gz", 3, "1;mesa;9.00;4;2026-03-01T00:00:00;;5"),
            ("b/dt=2026-03-01/a.csv.gz", 4, "3;lápis;1.00;1;2026-03-01T00:00:00;MG;6"),
        ],
        "source_file string, line_number long, line string",
    )
    merged = {r.ID_PEDIDO: r for r in versions.upsert_orders(current, landing.parse_order_lines(lines)).collect()}
    assert sorted(merged) == ["1", "2", "3"]
    assert merged["1"].QUANTIDADE == "4" and merged["1"].UF is None
    assert merged["2"].source_file.startswith("landing/orders")


def test_payments_insert_adds_nothing_on_rerun(spark, small_dir, tmp_path):
    from paylens import tables

    target = tables.payment_rows(spark, small_dir)
    inserts = str(tmp_path / "ins")
    first = catalog.payments_landing_insert(spark, small_dir, table_dir=inserts)
    second = catalog.payments_landing_insert(spark, small_dir, table_dir=inserts)
    assert first.count() == second.count()
    assert first.count() > target.count()
    assert spark.read.parquet(inserts).count() == first.count()
    keys = [c for c in target.columns if c != "source_file"]
    assert first.subtract(target).groupBy(*keys).count().where("count > 1").count() == 0


@pytest.mark.parametrize("which", ["orders", "payments"])
def test_quarantine_splits_every_row(spark, small_dir, tmp_path, which):
    from paylens import tables

    out = str(tmp_path / which)
    if which == "orders":
        labelled = catalog.validate_orders_quarantine(spark, small_dir, out_dir=out)
        source = tables.order_rows(spark, small_dir)
    else:
        labelled = catalog.validate_payments_quarantine(spark, small_dir, out_dir=out)
        source = tables.payment_rows(spark, small_dir)
    clean = spark.read.parquet(os.path.join(out, "valid=true"))
    held = spark.read.parquet(os.path.join(out, "valid=false"))
    assert clean.count() + held.count() == source.count()
    assert held.where(F.size("reasons") == 0).count() == 0
    assert dict(labelled.dtypes)["valid"] == "boolean"


def test_stage_counts_are_kept_with_each_run(spark, small_dir, tmp_path):
    from paylens import tables

    audit_dir = str(tmp_path / "audit")
    o, p = tables.order_rows(spark, small_dir), tables.payment_rows(spark, small_dir)
    first = audit.record_stage_counts(spark, o, p, audit_dir)
    audit.record_stage_counts(spark, o, p, audit_dir)
    assert spark.read.parquet(audit_dir).count() == 14
    counts = {r.stage: r.rows for r in first.collect()}
    assert counts["report_rows"] == catalog.refused_legitimate_report(spark, small_dir).count()


def test_report_job_over_landing_folders(spark, tmp_path):
    import gzip

    # Made-up landing files: one gzip and one plain CSV, one JSON Lines file.
    orders_dir = tmp_path / "landing" / "orders" / "dt=2025-02-01"
    orders_dir.mkdir(parents=True)
    header = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE\n"
    (orders_dir / "a.csv.gz").write_bytes(
        gzip.compress((header + "1;mesa;10.00;3;2025-02-01T10:00:00;SP;7\n2;cadeira;3.335;3;2025-02-02T10:00:00;RJ;8\n").encode())
    )
    (orders_dir / "b.csv").write_text(header + "3;sofa;100.00;1;2024-12-31T23:59:59;MG;9\n4;lápis;1.00;1;2025-03-01T00:00:00;;9\n")
    payments_dir = tmp_path / "landing" / "payments" / "dt=2025-02-03"
    payments_dir.mkdir(parents=True)
    lines = [
        '{"avaliacao_fraude": {"fraude": "false", "score": "5"}, "forma_pagamento": "pix", "id_pedido": "1", "status": "false"}',
        '{"avaliacao_fraude": {"fraude": false}, "forma_pagamento": "boleto", "id_pedido": "2", "status": " FALSE "}',
        '{"avaliacao_fraude": {"fraude": "0"}, "forma_pagamento": "pix", "id_pedido": "3", "status": "false"}',
        '{"avaliacao_fraude": {"fraude": "no"}, "forma_pagamento": "pix", "id_pedido": "4", "status": "false"}',
        '{"avaliacao_fraude": {"fraude": "no"}, "forma_pagamento": "pix", "id_pedido": "4", "sta',
    ]
    (payments_dir / "p.json").write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "published")
    first = publish.run_report_job(spark, str(tmp_path / "landing" / "orders"), str(tmp_path / "landing" / "payments"), out)
    rows = first.collect()
    again = publish.run_report_job(spark, str(tmp_path / "landing" / "orders"), str(tmp_path / "landing" / "payments"), out)
    assert again.count() == len(rows) == 3
    assert [(r.id_pedido, r.UF, str(r.valor_total)) for r in sorted(rows, key=lambda r: r.id_pedido)] == [
        ("1", "SP", "30.00"), ("2", "RJ", "10.02"), ("4", None, "1.00"),
    ]
    parts = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    ordered = [r.UF for name in parts for r in spark.read.parquet(os.path.join(out, name)).collect()]
    assert ordered == [None, "RJ", "SP"]


def test_report_job_reads_and_writes_other_formats(spark, tmp_path):
    # Orders and payments are made up for the test.
    order = {S.ORDER_ID: "7", S.CREATED_AT: "2025-05-06T07:08:09", S.STATE: "BA", S.UNIT_PRICE: "2.50", S.QUANTITY: "4"}
    payment = {S.PAYMENT_ORDER_ID: "7", S.STATUS: "false", "fraude": "false"}
    orders(spark, order).write.parquet(str(tmp_path / "orders"))
    payments(spark, payment).write.orc(str(tmp_path / "payments"))
    published = publish.run_report_job(
        spark,
        str(tmp_path / "orders"),
        str(tmp_path / "payments"),
        str(tmp_path / "report"),
        orders_format="parquet",
        orders_options={},
        payments_format="orc",
        payments_options={},
        out_format="csv",
        out_options={"sep": "|", "header": "true"},
    )
    assert [(r.id_pedido, r.UF, str(r.valor_total)) for r in published.collect()] == [("7", "BA", "10.00")]
    text = "".join(f.read_text() for f in (tmp_path / "report").glob("*.csv"))
    assert text.startswith("id_pedido|UF|")


def test_an_empty_state_is_told_from_a_missing_one(spark, tmp_path):
    row = spark.sql("select '1' id, explode(array('', null, 'SP')) uf, 'pix' m, cast(1 as decimal(12,2)) v, timestamp'2025-01-01' d")
    out = str(tmp_path / "by-state")
    publish.publish_by_state(row.toDF(*S.REPORT_COLUMNS), out)
    assert sorted((r.UF for r in publish.read_by_state(spark, out).collect()), key=str) == ["", None, "SP"]
    assert len([d for d in os.listdir(out) if d.startswith("state=")]) == 3
