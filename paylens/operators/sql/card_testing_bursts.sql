-- Ten-minute epoch-aligned windows with at least five refused attempts on one order.
WITH f AS (
  SELECT id_pedido AS order_id, forma_pagamento AS m,
         time_bucket(INTERVAL 10 MINUTE, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S'), TIMESTAMP '1970-01-01') AS ws
  FROM payment_rows
  WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL AND lower(trim(status, ' ')) = 'false')
SELECT order_id, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS refused_attempts,
       count(DISTINCT m) AS distinct_methods
FROM f GROUP BY order_id, ws HAVING count(*) >= 5
