-- The 2025 report under its published names, as read back from the per-state folders.
SELECT o.ID_PEDIDO AS id_pedido,
       o.UF AS UF,
       p.forma_pagamento AS forma_pagamento,
       CAST(CAST(o.VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(o.QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS valor_total,
       strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS data_pedido
FROM order_rows o
JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
WHERE year(strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) = 2025
  AND lower(trim(p.status, ' ')) = 'false'
  AND lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f', 'false', 'n', 'no', '0')
