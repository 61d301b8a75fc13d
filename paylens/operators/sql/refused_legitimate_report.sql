-- Refused-but-legitimate report rows for report year 2025, in DuckDB SQL.
SELECT o.ID_PEDIDO AS order_id,
       o.UF AS state,
       p.forma_pagamento AS payment_method,
       CAST(CAST(o.VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(o.QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total,
       strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date
FROM order_rows o
JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
WHERE year(strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) = 2025
  AND lower(trim(p.status, ' ')) = 'false'
  AND lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f', 'false', 'n', 'no', '0')
ORDER BY state NULLS FIRST, payment_method NULLS FIRST, order_date NULLS FIRST
