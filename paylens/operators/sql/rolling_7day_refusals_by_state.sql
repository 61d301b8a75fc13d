-- Seven-day rolling 2025 refused-legitimate rows and value per state.
WITH pairs AS (
  SELECT o.ID_PEDIDO AS order_id, o.UF AS state, p.forma_pagamento AS payment_method,
         CAST(CAST(o.VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(o.QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total,
         strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date, o.PRODUTO, o.ID_CLIENTE
  FROM order_rows o JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
  WHERE lower(trim(p.status, ' ')) = 'false'
    AND lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0')),
daily AS (
  SELECT state, CAST(order_date AS DATE) AS day, count(*) AS rows_day, coalesce(sum(order_total), 0) AS value_day
  FROM pairs WHERE year(order_date) = 2025 GROUP BY 1, 2)
SELECT a.state, a.day, a.rows_day, sum(b.rows_day) AS rows_7d, CAST(sum(b.value_day) AS DECIMAL(22,2)) AS value_7d
FROM daily a JOIN daily b ON a.state IS NOT DISTINCT FROM b.state AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.state, a.day, a.rows_day
