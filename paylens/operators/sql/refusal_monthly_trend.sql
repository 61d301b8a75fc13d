-- Refused-legitimate pairs per month of the order date, all years.
WITH pairs AS (
  SELECT o.ID_PEDIDO AS order_id, o.UF AS state, p.forma_pagamento AS payment_method,
         CAST(CAST(o.VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(o.QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total,
         strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date, o.PRODUTO, o.ID_CLIENTE
  FROM order_rows o JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
  WHERE lower(trim(p.status, ' ')) = 'false'
    AND lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0'))
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS report_rows,
       count(DISTINCT order_id) AS distinct_orders, CAST(sum(order_total) AS DECIMAL(22,2)) AS total_value
FROM pairs WHERE order_date IS NOT NULL GROUP BY ALL
