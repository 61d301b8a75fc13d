-- Daily orders, items and value per state over current order versions.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_PEDIDO ORDER BY source_file DESC NULLS LAST,
               PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
               DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn
    FROM order_rows WHERE ID_PEDIDO IS NOT NULL) WHERE rn = 1)
SELECT CAST(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS DATE) AS day, UF AS state, count(*) AS orders,
       coalesce(sum(CAST(QUANTIDADE AS INTEGER)), 0) AS items,
       CAST(sum(CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS value
FROM current WHERE DATA_CRIACAO IS NOT NULL
GROUP BY ALL
