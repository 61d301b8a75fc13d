-- Order ids no payment names exactly.
SELECT ID_PEDIDO, count(*) AS order_rows, min(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) AS first_created
FROM order_rows o
WHERE ID_PEDIDO IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment_rows p WHERE p.id_pedido = o.ID_PEDIDO)
GROUP BY ID_PEDIDO
