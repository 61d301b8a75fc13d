-- Per method of the first legitimate refusal: orders, orders approved later, rate and median seconds to approval.
WITH f AS (
  SELECT id_pedido AS order_id, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t, forma_pagamento AS m,
         lower(trim(status, ' ')) AS s,
         lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS legit
  FROM payment_rows WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL),
firsts AS (
  SELECT order_id, t AS refused_at, m AS method FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY t, m NULLS LAST) AS rn
    FROM f WHERE s = 'false' AND legit) WHERE rn = 1),
rec AS (
  SELECT firsts.order_id, min(f.t) AS approved_at FROM firsts JOIN f ON f.order_id = firsts.order_id
  WHERE f.s = 'true' AND f.t > firsts.refused_at GROUP BY firsts.order_id),
per AS (
  SELECT firsts.method, CAST(epoch(rec.approved_at) - epoch(firsts.refused_at) AS BIGINT) AS seconds
  FROM firsts LEFT JOIN rec USING (order_id))
SELECT method AS payment_method, count(*) AS orders, count(seconds) AS recovered,
       count(seconds) / count(*) AS recovery_rate, quantile_disc(seconds, 0.5) AS median_seconds_to_recover
FROM per GROUP BY method
