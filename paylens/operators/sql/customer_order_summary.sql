-- Per customer of current orders: count, first and last order, value and states.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_PEDIDO ORDER BY source_file DESC NULLS LAST,
               PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
               DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn
    FROM order_rows WHERE ID_PEDIDO IS NOT NULL) WHERE rn = 1)
SELECT ID_CLIENTE AS customer_id, count(*) AS orders,
       min(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) AS first_order,
       max(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) AS last_order,
       CAST(sum(CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_value,
       count(DISTINCT UF) AS states
FROM current WHERE ID_CLIENTE IS NOT NULL
GROUP BY ID_CLIENTE
