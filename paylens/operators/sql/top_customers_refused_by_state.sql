-- Per state, the three customers with the most 2025 refused-legitimate value.
WITH pairs AS (
  SELECT o.ID_PEDIDO AS order_id, o.UF AS state, p.forma_pagamento AS payment_method,
         CAST(CAST(o.VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(o.QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total,
         strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date, o.PRODUTO, o.ID_CLIENTE
  FROM order_rows o JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
  WHERE lower(trim(p.status, ' ')) = 'false'
    AND lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0')),
per AS (
  SELECT state, ID_CLIENTE AS customer_id, CAST(coalesce(sum(order_total), 0) AS DECIMAL(22,2)) AS refused_value,
         count(*) AS report_rows
  FROM pairs WHERE year(order_date) = 2025 AND ID_CLIENTE IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY refused_value DESC, report_rows DESC, customer_id) AS rank
  FROM per)
SELECT state, CAST(rank AS INTEGER) AS rank, customer_id, refused_value, report_rows FROM ranked WHERE rank <= 3
