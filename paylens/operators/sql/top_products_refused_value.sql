-- Top ten normalised products by 2025 refused-legitimate value.
WITH pairs AS (
  SELECT o.ID_PEDIDO AS order_id, o.UF AS state, p.forma_pagamento AS payment_method,
         CAST(CAST(o.VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(o.QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total,
         strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date, o.PRODUTO, o.ID_CLIENTE
  FROM order_rows o JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
  WHERE lower(trim(p.status, ' ')) = 'false'
    AND lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0')),
per AS (
  SELECT lower(trim(regexp_replace(PRODUTO, '[\s\p{Z}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'))) AS product,
         CAST(coalesce(sum(order_total), 0) AS DECIMAL(22,2)) AS refused_value, count(*) AS report_rows
  FROM pairs WHERE year(order_date) = 2025 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY refused_value DESC, product ASC NULLS LAST) AS INTEGER) AS rank, *
FROM per ORDER BY refused_value DESC, product ASC NULLS LAST LIMIT 10
