"""Per-order attempt logic checked against brute-force Python on made-up
rows with ties, day boundaries and missing times."""

from __future__ import annotations

from collections import Counter, defaultdict

from feeds import orders, payments
from paylens import catalog, tables
from paylens.operators import attempts, linkage
from paylens.operators.components import connected_components


def _made_up_attempts(spark):
    # Made-up attempts: equal times, a day boundary, NULL times and methods.
    rows = [
        ("1", "2025-03-01T23:59:59", "pix", "false"),
        ("1", "2025-03-01T23:59:59", "credit_card", "false"),
        ("1", "2025-03-02T00:00:00", "boleto", "true"),
        ("1", "2025-03-02T00:00:00", None, "false"),
        ("1", "2025-03-05T10:00:00", "credit_card", "false"),
        ("1", None, "pix", "false"),
        ("2", "2025-03-01T10:00:00", "pix", " FALSE "),
        ("2", "2025-03-01T10:00:00", "pix", "true"),
        ("3", None, "pix", "false"),
    ]
    return payments(
        spark, *[{"id_pedido": i, "data_processamento": t, "forma_pagamento": m, "status": s} for i, t, m, s in rows]
    ), rows


def test_attempt_numbers_and_totals(spark):
    df, rows = _made_up_attempts(spark)
    got = Counter(
        (r.order_id, r.processed_at.isoformat() if r.processed_at else None, r.payment_method, r.attempt_no, r.attempts_total)
        for r in attempts.payment_attempt_sequence(df).collect()
    )
    want = Counter()
    for i, t, m, _ in rows:
        mine = [x for x in rows if x[0] == i]
        no = None if t is None else 1 + sum(1 for x in mine if x[1] is not None and x[1] < t)
        want[(i, t, m, no, len(mine))] += 1
    assert got == want


def test_method_switches_cross_day_boundaries(spark):
    df, rows = _made_up_attempts(spark)
    got = Counter({(r.order_id, r.from_method, r.to_method): r.switches for r in attempts.method_switch_after_refusal(df).collect()})
    want = Counter()
    for i, t, m, s in rows:
        if t is None or m is None or s.strip(" ").lower() != "false":
            continue
        later = sorted({x[1] for x in rows if x[0] == i and x[1] is not None and x[1] > t})
        if not later:
            continue
        for x in rows:
            if x[0] == i and x[1] == later[0] and x[2] is not None and x[2] != m:
                want[(i, m, x[2])] += 1
    assert got == want


def test_collision_components_match_union_find(spark, small_dir):
    rows = tables.order_rows(spark, small_dir).select("ID_PEDIDO", "ID_CLIENTE").collect()
    customers_of = defaultdict(set)
    for r in rows:
        if r.ID_PEDIDO is not None and r.ID_CLIENTE is not None:
            customers_of[r.ID_PEDIDO].add(r.ID_CLIENTE)
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    shared = {k: v for k, v in customers_of.items() if len(v) >= 2}
    for group in shared.values():
        first, *rest = sorted(group)
        for other in rest:
            parent[find(other)] = find(first)
    members = defaultdict(set)
    for c in {c for g in shared.values() for c in g}:
        members[find(c)].add(c)
    want = set()
    for comp in members.values():
        links = sum(1 for g in shared.values() if g <= comp)
        for c in comp:
            want.add((c, min(comp), len(comp), links))
    got = {tuple(r) for r in catalog.order_id_collision_components(spark, small_dir).collect()}
    assert got == want


def test_collision_components_on_a_chain(spark):
    # Made-up orders: ids reused along a chain of customers c1 - c2 - c3 - c4.
    o = orders(
        spark,
        {"ID_PEDIDO": "a", "ID_CLIENTE": "c1"}, {"ID_PEDIDO": "a", "ID_CLIENTE": "c2"},
        {"ID_PEDIDO": "b", "ID_CLIENTE": "c2"}, {"ID_PEDIDO": "b", "ID_CLIENTE": "c3"},
        {"ID_PEDIDO": "c", "ID_CLIENTE": "c3"}, {"ID_PEDIDO": "c", "ID_CLIENTE": "c4"},
        {"ID_PEDIDO": "d", "ID_CLIENTE": "c9"}, {"ID_PEDIDO": None, "ID_CLIENTE": "c9"},
    )
    got = sorted(tuple(r) for r in linkage.collision_components(o).collect())
    assert got == [("c1", "c1", 4, 3), ("c2", "c1", 4, 3), ("c3", "c1", 4, 3), ("c4", "c1", 4, 3)]


def test_long_chains_fold_into_one_component(spark):
    edges = spark.range(400).selectExpr("id as a", "id + 1 as b")
    found = connected_components(edges).groupBy("component").count().collect()
    assert [tuple(r) for r in found] == [(0, 401)]
