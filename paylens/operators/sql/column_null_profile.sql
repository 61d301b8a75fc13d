-- Rows, NULLs, blank texts and distinct values per column of both raw feeds.
WITH o AS (
  SELECT 'order_rows' AS table_name, c.name AS column_name, c.value
  FROM order_rows, LATERAL (VALUES ('ID_PEDIDO', ID_PEDIDO), ('PRODUTO', PRODUTO), ('VALOR_UNITARIO', VALOR_UNITARIO),
       ('QUANTIDADE', QUANTIDADE), ('DATA_CRIACAO', DATA_CRIACAO), ('UF', UF), ('ID_CLIENTE', ID_CLIENTE),
       ('source_file', source_file)) AS c(name, value)),
p AS (
  SELECT 'payment_rows' AS table_name, c.name AS column_name, c.value
  FROM payment_rows, LATERAL (VALUES ('avaliacao_fraude.fraude', avaliacao_fraude.fraude),
       ('avaliacao_fraude.score', avaliacao_fraude.score), ('data_processamento', data_processamento),
       ('forma_pagamento', forma_pagamento), ('id_pedido', id_pedido), ('status', status),
       ('valor_pagamento', valor_pagamento), ('source_file', source_file)) AS c(name, value)),
cells AS (SELECT * FROM o UNION ALL SELECT * FROM p)
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_full_match(value, '[ \t]*')) AS blanks,
       count(DISTINCT value) AS distinct_values
FROM cells GROUP BY ALL
UNION ALL
SELECT 'payment_rows', 'avaliacao_fraude', count(*), count(*) FILTER (WHERE avaliacao_fraude IS NULL), NULL, NULL
FROM payment_rows
