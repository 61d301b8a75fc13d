-- Payment attempts processed before their order's earliest creation.
WITH early AS (
  SELECT ID_PEDIDO AS order_id, min(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) AS order_created
  FROM order_rows WHERE ID_PEDIDO IS NOT NULL GROUP BY 1)
SELECT p.id_pedido AS order_id, p.forma_pagamento AS payment_method,
       strptime(p.data_processamento, '%Y-%m-%dT%H:%M:%S') AS processed_at, e.order_created,
       CAST(epoch(e.order_created) - epoch(strptime(p.data_processamento, '%Y-%m-%dT%H:%M:%S')) AS BIGINT) AS seconds_early
FROM payment_rows p JOIN early e ON e.order_id = p.id_pedido
WHERE strptime(p.data_processamento, '%Y-%m-%dT%H:%M:%S') < e.order_created
