-- Conformed orders created in 2025.
SELECT * FROM (
  SELECT ID_PEDIDO AS order_id, UF AS state, strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date,
         CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total
  FROM order_rows)
WHERE year(order_date) = 2025
