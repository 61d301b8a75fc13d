-- Order ids with two or more distinct contents.
SELECT ID_PEDIDO, count(DISTINCT (PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE)) AS versions,
       count(*) AS rows, min(source_file) AS first_file, max(source_file) AS last_file
FROM order_rows WHERE ID_PEDIDO IS NOT NULL
GROUP BY ID_PEDIDO
HAVING count(DISTINCT (PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE)) >= 2
