-- Order rows repeated in every column, with their copy count.
SELECT ID_PEDIDO, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE, source_file, count(*) AS copies
FROM order_rows
GROUP BY ALL HAVING count(*) >= 2
