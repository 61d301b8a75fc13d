-- 2025 report rows per state with a count per payment method.
WITH pairs AS (
  SELECT o.ID_PEDIDO AS order_id, o.UF AS state, p.forma_pagamento AS payment_method,
         CAST(CAST(o.VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(o.QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total,
         strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date, o.PRODUTO, o.ID_CLIENTE
  FROM order_rows o JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
  WHERE lower(trim(p.status, ' ')) = 'false'
    AND lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0'))
SELECT state, count(*) FILTER (WHERE payment_method = 'credit_card') AS credit_card,
       count(*) FILTER (WHERE payment_method = 'pix') AS pix,
       count(*) FILTER (WHERE payment_method = 'boleto') AS boleto,
       count(*) FILTER (WHERE payment_method = 'debit_card') AS debit_card,
       count(*) FILTER (WHERE payment_method IS NULL OR payment_method NOT IN ('credit_card','pix','boleto','debit_card')) AS other
FROM pairs WHERE year(order_date) = 2025 GROUP BY state
