-- Every order row paired with every payment of the same raw id.
SELECT o.ID_PEDIDO AS order_id, o.UF AS state, strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date,
       CAST(CAST(o.VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(o.QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total,
       p.forma_pagamento AS payment_method,
       CASE lower(trim(p.status, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS payment_status,
       p.avaliacao_fraude.fraude AS fraud_flag,
       strptime(p.data_processamento, '%Y-%m-%dT%H:%M:%S') AS processing_date
FROM order_rows o JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
