-- Approved payments without a known order id and the open orders they fit, from all pairs of equal amount.
WITH current_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_PEDIDO ORDER BY source_file DESC NULLS LAST,
             PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
             DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn
    FROM order_rows WHERE ID_PEDIDO IS NOT NULL) WHERE rn = 1),
approved AS (
  SELECT DISTINCT avaliacao_fraude IS NULL AS none, avaliacao_fraude, data_processamento, forma_pagamento, id_pedido,
         status, valor_pagamento, ltrim(trim(id_pedido, E' \t\n\r'), '0') AS loose,
         regexp_replace(valor_pagamento, '^R\$ ', '') AS v
  FROM payment_rows WHERE lower(trim(status, ' ')) = 'true'),
unassigned AS (
  SELECT row_number() OVER () AS n, id_pedido, forma_pagamento, CAST(data_processamento AS TIMESTAMP) AS processed_at,
         CASE WHEN regexp_full_match(v, '-?[0-9]+\.[0-9]{2}') THEN CAST(v AS DECIMAL(22,2))
              WHEN regexp_full_match(v, '-?[0-9]{1,3}(\.[0-9]{3})*,[0-9]{2}')
                THEN CAST(replace(replace(v, '.', ''), ',', '.') AS DECIMAL(22,2)) END AS amount
  FROM approved
  WHERE id_pedido IS NULL
     OR loose NOT IN (SELECT ltrim(trim(ID_PEDIDO, E' \t\n\r'), '0') FROM order_rows WHERE ID_PEDIDO IS NOT NULL)),
open_orders AS (
  SELECT ID_PEDIDO AS order_id, CAST(DATA_CRIACAO AS TIMESTAMP) AS created_at,
         CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS total
  FROM current_orders
  WHERE ltrim(trim(ID_PEDIDO, E' \t\n\r'), '0') NOT IN (SELECT loose FROM approved WHERE loose IS NOT NULL)),
fits AS (
  SELECT n, order_id, count(*) OVER (PARTITION BY n) AS orders, count(*) OVER (PARTITION BY order_id) AS payments
  FROM unassigned JOIN open_orders ON amount = total
   AND processed_at BETWEEN created_at AND created_at + INTERVAL 72 HOURS)
SELECT id_pedido AS raw_payment_id, processed_at, forma_pagamento AS payment_method, amount,
       (SELECT count(*) FROM fits f WHERE f.n = u.n) AS candidates,
       (SELECT max(f.order_id) FROM fits f WHERE f.n = u.n AND orders = 1 AND payments = 1) AS order_id
FROM unassigned u
