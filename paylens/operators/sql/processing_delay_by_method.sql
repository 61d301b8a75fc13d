-- Delay from earliest order creation to payment processing, per raw method.
WITH early AS (
  SELECT ID_PEDIDO AS order_id, min(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) AS order_created
  FROM order_rows WHERE ID_PEDIDO IS NOT NULL GROUP BY 1),
d AS (
  SELECT p.forma_pagamento AS payment_method,
         epoch(strptime(p.data_processamento, '%Y-%m-%dT%H:%M:%S')) - epoch(e.order_created) AS delay
  FROM payment_rows p JOIN early e ON e.order_id = p.id_pedido
  WHERE p.data_processamento IS NOT NULL AND e.order_created IS NOT NULL)
SELECT payment_method, count(*) AS payments, avg(delay) AS avg_delay_seconds,
       CAST(max(delay) AS BIGINT) AS max_delay_seconds, count(*) FILTER (WHERE delay < 0) AS negative_delays
FROM d GROUP BY payment_method
