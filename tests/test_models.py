"""Models: held-out quality and well-formed outputs."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from paylens import catalog, tables
from paylens.functions import fraud_verdict, verdict_boolean


def test_fraud_classifier_auc_on_newer_files(spark, small_dir):
    scored = catalog.fraud_verdict_classifier(spark, small_dir)
    payments = tables.payment_rows(spark, small_dir)
    newer = payments.where(F.col("source_file") >= "landing/payments/dt=2026-01-01")
    assert scored.count() == newer.count()
    labels = newer.select(
        "source_file", "id_pedido", "data_processamento",
        verdict_boolean(fraud_verdict(F.col("avaliacao_fraude"))).alias("y"),
    ).dropDuplicates()
    joined = scored.dropDuplicates().join(labels, ["source_file", "id_pedido", "data_processamento"], "inner")
    joined = joined.where("y is not null").withColumn("y", F.col("y").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="y").evaluate(joined)
    assert auc >= 0.85
    assert scored.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0


def test_refusal_model_beats_chance(spark, small_dir):
    scored = catalog.refusal_probability_model(spark, small_dir).where("refused is not null")
    labelled = scored.withColumn("y", F.col("refused").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="refusal_probability", labelCol="y").evaluate(labelled)
    assert auc > 0.55


def test_segments_cover_every_customer(spark, small_dir):
    seg = catalog.customer_segments(spark, small_dir, k=4)
    summary = catalog.customer_order_summary(spark, small_dir)
    assert seg.count() == summary.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_amount_outliers_match_a_brute_force_check(spark, small_dir):
    import re
    import statistics
    from decimal import Decimal

    rows = tables.payment_rows(spark, small_dir).select("id_pedido", "forma_pagamento", "valor_pagamento").collect()
    groups: dict = {}
    for r in rows:
        if r.valor_pagamento is not None and re.fullmatch(r"-?[0-9]+\.[0-9]{2}", r.valor_pagamento):
            groups.setdefault(r.forma_pagamento, []).append((r.id_pedido, Decimal(r.valor_pagamento)))
    want = set()
    for method, items in groups.items():
        xs = [float(a) for _, a in items]
        mean, sd = statistics.fmean(xs), statistics.pstdev(xs)
        for order_id, amount in items:
            if sd > 0 and abs(float(amount) - mean) > 4 * sd:
                want.add((order_id, method, amount))
    got = {(r.order_id, r.payment_method, r.amount) for r in catalog.payment_amount_outliers(spark, small_dir).collect()}
    assert got == want
