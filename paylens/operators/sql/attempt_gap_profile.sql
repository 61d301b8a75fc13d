-- Gaps between an order's dated attempts and the attempts at its next time, per method pair.
WITH f AS (
  SELECT id_pedido AS order_id, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t, forma_pagamento AS m
  FROM payment_rows WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL),
times AS (SELECT DISTINCT order_id, t FROM f),
nxt AS (SELECT order_id, t, lead(t) OVER (PARTITION BY order_id ORDER BY t) AS nt FROM times),
p AS (
  SELECT a.m AS from_method, b.m AS to_method, epoch(b.t) - epoch(a.t) AS gap
  FROM f a JOIN nxt ON nxt.order_id = a.order_id AND nxt.t = a.t
  JOIN f b ON b.order_id = a.order_id AND b.t = nxt.nt)
SELECT from_method, to_method, count(*) AS pairs, avg(gap) AS avg_gap_seconds,
       CAST(min(gap) AS BIGINT) AS min_gap_seconds, CAST(max(gap) AS BIGINT) AS max_gap_seconds
FROM p GROUP BY ALL
