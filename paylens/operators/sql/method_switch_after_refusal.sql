-- Method changes from a refused attempt to the attempts at the order's next time.
WITH f AS (
  SELECT id_pedido AS order_id, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t,
         forma_pagamento AS m, lower(trim(status, ' ')) AS s
  FROM payment_rows WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL),
times AS (SELECT DISTINCT order_id, t FROM f),
nxt AS (SELECT order_id, t, lead(t) OVER (PARTITION BY order_id ORDER BY t) AS nt FROM times)
SELECT a.order_id, a.m AS from_method, b.m AS to_method, count(*) AS switches
FROM f a JOIN nxt ON nxt.order_id = a.order_id AND nxt.t = a.t
JOIN f b ON b.order_id = a.order_id AND b.t = nxt.nt
WHERE a.s = 'false' AND a.m IS NOT NULL AND b.m IS NOT NULL AND a.m <> b.m
GROUP BY ALL
