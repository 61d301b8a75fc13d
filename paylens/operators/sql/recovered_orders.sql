-- Orders whose first legitimate refusal was followed by an approval.
WITH f AS (
  SELECT id_pedido AS order_id, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t,
         lower(trim(status, ' ')) AS s,
         lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS legit
  FROM payment_rows WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL),
r AS (SELECT order_id, min(t) AS refused_at FROM f WHERE s = 'false' AND legit GROUP BY order_id),
a AS (SELECT r.order_id, r.refused_at, min(f.t) AS approved_at FROM r JOIN f ON f.order_id = r.order_id
      WHERE f.s = 'true' AND f.t > r.refused_at GROUP BY r.order_id, r.refused_at)
SELECT order_id, refused_at, approved_at, CAST(epoch(approved_at) - epoch(refused_at) AS BIGINT) AS seconds_to_recover
FROM a
