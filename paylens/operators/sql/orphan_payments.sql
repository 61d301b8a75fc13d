-- Payments whose id equals no order id, with the reason.
WITH ids AS (SELECT DISTINCT ID_PEDIDO AS k FROM order_rows WHERE ID_PEDIDO IS NOT NULL),
     loose AS (SELECT DISTINCT ltrim(trim(k, E' \t\n\r'), '0') AS l FROM ids)
SELECT p.avaliacao_fraude, p.data_processamento, p.forma_pagamento, p.id_pedido, p.status, p.valor_pagamento,
       p.source_file,
       CASE WHEN p.id_pedido IS NULL THEN 'null_id'
            WHEN ltrim(trim(p.id_pedido, E' \t\n\r'), '0') IN (SELECT l FROM loose) THEN 'format_mismatch'
            ELSE 'unknown' END AS reason
FROM payment_rows p
WHERE p.id_pedido IS NULL OR p.id_pedido NOT IN (SELECT k FROM ids)
