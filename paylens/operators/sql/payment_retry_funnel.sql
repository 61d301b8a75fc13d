-- Per order with a refused dated attempt: attempts after the first refusal, methods tried, final status.
WITH f AS (
  SELECT id_pedido AS order_id, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t, forma_pagamento AS m,
         lower(trim(status, ' ')) AS s
  FROM payment_rows WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL),
first AS (SELECT order_id, min(t) AS first_refused_at FROM f WHERE s = 'false' GROUP BY order_id),
later AS (SELECT f.*, first.first_refused_at FROM f JOIN first USING (order_id) WHERE f.t >= first.first_refused_at),
agg AS (
  SELECT order_id, first_refused_at, count(*) FILTER (WHERE t > first_refused_at) AS attempts_after,
         count(DISTINCT m) AS methods_tried, max(t) AS last_processed
  FROM later GROUP BY order_id, first_refused_at),
lastrows AS (
  SELECT l.order_id, count(*) AS n, count(*) FILTER (WHERE s = 'true') AS a, count(*) FILTER (WHERE s = 'false') AS r
  FROM later l JOIN agg ON agg.order_id = l.order_id AND l.t = agg.last_processed GROUP BY l.order_id)
SELECT agg.order_id, agg.first_refused_at, agg.attempts_after, agg.methods_tried, agg.last_processed,
       CASE WHEN lastrows.n = lastrows.a THEN true WHEN lastrows.n = lastrows.r THEN false END AS final_status,
       CAST(epoch(agg.last_processed) - epoch(agg.first_refused_at) AS BIGINT) AS seconds_to_last
FROM agg JOIN lastrows USING (order_id)
