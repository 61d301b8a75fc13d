-- Per order id, the outcome of all its payment attempts.
WITH f AS (
  SELECT id_pedido AS order_id, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t,
         CASE lower(trim(status, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS s,
         lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('t','true','y','yes','1') AS fraud
  FROM payment_rows WHERE id_pedido IS NOT NULL),
agg AS (
  SELECT order_id, count(*) AS attempts, count(*) FILTER (WHERE s) AS approved,
         count(*) FILTER (WHERE NOT s) AS refused, count(*) FILTER (WHERE s IS NULL) AS unknown,
         count(*) FILTER (WHERE fraud) AS fraud_flagged, min(t) AS first_processed, max(t) AS last_processed
  FROM f GROUP BY order_id),
lastrows AS (
  SELECT f.order_id, count(*) AS n, count(*) FILTER (WHERE s) AS a, count(*) FILTER (WHERE NOT s) AS r
  FROM f JOIN agg ON f.order_id = agg.order_id AND f.t = agg.last_processed GROUP BY f.order_id)
SELECT agg.*, CASE WHEN l.n = l.a THEN true WHEN l.n = l.r THEN false END AS last_status
FROM agg LEFT JOIN lastrows l ON l.order_id = agg.order_id
