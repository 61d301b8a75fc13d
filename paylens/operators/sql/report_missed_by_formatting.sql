-- Refused-but-legitimate pairs that only match once ids and statuses are tidied.
WITH o AS (
  SELECT ID_PEDIDO, UF, strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS t,
         CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS total,
         ltrim(trim(ID_PEDIDO, E' \t\n\r'), '0') AS k
  FROM order_rows WHERE year(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) = 2025),
p AS (
  SELECT *, ltrim(trim(id_pedido, E' \t\n\r'), '0') AS k, coalesce(lower(trim(status, ' ')) = 'false', false) AS plain
  FROM payment_rows
  WHERE lower(trim(status, E' \t\n\r')) IN ('f','false','n','no','0')
    AND lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0'))
SELECT o.ID_PEDIDO AS order_id, UF AS state, forma_pagamento AS payment_method, total AS order_total, t AS order_date,
       p.id_pedido AS raw_payment_id, status AS raw_status,
       list_filter([CASE WHEN o.ID_PEDIDO <> p.id_pedido THEN 'order_id' END, CASE WHEN NOT plain THEN 'status' END],
                   lambda x: x IS NOT NULL) AS causes
FROM o JOIN p ON o.k = p.k AND o.k <> '' WHERE o.ID_PEDIDO <> p.id_pedido OR NOT plain
