-- Every current order against its approved payments, re-deliveries counted once.
WITH current_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_PEDIDO ORDER BY source_file DESC NULLS LAST,
             PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
             DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn
    FROM order_rows WHERE ID_PEDIDO IS NOT NULL) WHERE rn = 1),
a AS (SELECT DISTINCT avaliacao_fraude IS NULL AS none, avaliacao_fraude, data_processamento, forma_pagamento, id_pedido,
             status, valor_pagamento, regexp_replace(valor_pagamento, '^R\$ ', '') AS v
      FROM payment_rows WHERE lower(trim(status, ' ')) = 'true'),
s AS (SELECT id_pedido, count(*) AS approved, sum(CASE
        WHEN regexp_full_match(v, '-?[0-9]+\.[0-9]{2}') THEN CAST(v AS DECIMAL(22,2))
        WHEN regexp_full_match(v, '-?[0-9]{1,3}(\.[0-9]{3})*,[0-9]{2}')
          THEN CAST(replace(replace(v, '.', ''), ',', '.') AS DECIMAL(22,2)) END) AS paid,
        count(*) FILTER (v IS NULL OR NOT regexp_full_match(v, '-?([0-9]+\.|[0-9]{1,3}(\.[0-9]{3})*,)[0-9]{2}')) AS unreadable
      FROM a GROUP BY 1),
o AS (SELECT ID_PEDIDO, CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS total
      FROM current_orders)
SELECT o.ID_PEDIDO AS order_id, total AS order_total, coalesce(approved, 0) AS approved, coalesce(unreadable, 0) AS unreadable,
       coalesce(paid, 0) AS paid, total - coalesce(paid, 0) AS balance
FROM o LEFT JOIN s ON s.id_pedido = o.ID_PEDIDO
