"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from paylens import schemas as S
from paylens import catalog, tables
from paylens.functions import score_value, status_text, verdict_boolean


def test_score_percentiles_within_rank_error(spark, small_dir):
    payments = tables.payment_rows(spark, small_dir)
    a = F.col(S.FRAUD_ASSESSMENT)
    scored = payments.select(
        verdict_boolean(a.getField("fraude")).alias("verdict"), score_value(a.getField("score")).alias("score")
    ).where("score is not null")
    values: dict = {}
    for r in scored.collect():
        values.setdefault(r.verdict, []).append(r.score)
    for r in catalog.approx_score_percentiles(spark, small_dir).collect():
        xs = sorted(values[r.verdict])
        n = len(xs)
        assert r.scored == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(1 for x in xs if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in xs if x < v) <= (q + 0.01) * n


def test_distinct_customers_within_tolerance(spark, small_dir):
    orders = tables.order_rows(spark, small_dir)
    exact = {
        r.state: (r.rows, r.customers)
        for r in orders.groupBy(F.col("UF").alias("state")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("ID_CLIENTE").alias("customers")
        ).collect()
    }
    for r in catalog.approx_distinct_customers_by_state(spark, small_dir).collect():
        rows, customers = exact[r.state]
        assert r.rows == rows
        tolerance = 2 if customers < 40 else 0.05 * customers
        assert abs(r.customers - customers) <= tolerance


def test_heavy_hitters_cover_every_id_above_the_share(spark, small_dir):
    payments = tables.payment_rows(spark, small_dir)
    n = payments.count()
    counts = {r.id_pedido: r["count"] for r in payments.where("id_pedido is not null").groupBy("id_pedido").count().collect()}
    found = {r.order_id: r for r in catalog.approx_heavy_hitter_orders(spark, small_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(found)
    for k, r in found.items():
        assert counts[k] >= 0.005 * n
        assert abs(r.attempts - counts[k]) <= 0.001 * n
        assert math.isclose(r.share, r.attempts / n)


def test_sampled_refusals_within_bound(spark, small_dir):
    payments = tables.payment_rows(spark, small_dir)
    method = F.col("forma_pagamento")
    group = F.when(method.isin(S.KNOWN_METHODS), method).otherwise(F.lit("other"))
    exact = {
        r.g: r.refused
        for r in payments.groupBy(group.alias("g"))
        .agg(F.count_if(F.coalesce(status_text(F.col("status")) == "false", F.lit(False))).alias("refused"))
        .collect()
    }
    f = 0.1
    for r in catalog.sampled_refusal_estimate(spark, small_dir, f).collect():
        big_r = exact[r.method_group]
        assert abs(r.estimated_refusals - big_r) <= 5 * math.sqrt(big_r * (1 - f) / f) + 1 / f
