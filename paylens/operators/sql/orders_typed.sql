-- The orders feed typed: decimal price, integer quantity, creation instant.
SELECT ID_PEDIDO, PRODUTO, CAST(VALOR_UNITARIO AS DECIMAL(12,2)) AS VALOR_UNITARIO,
       CAST(QUANTIDADE AS INTEGER) AS QUANTIDADE,
       strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS DATA_CRIACAO, UF, ID_CLIENTE
FROM order_rows
