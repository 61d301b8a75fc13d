-- Every order row, without the ids of customers whose last order is over a year older than the latest one.
WITH last_orders AS (SELECT ID_CLIENTE, max(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) AS t FROM order_rows GROUP BY 1)
SELECT ID_PEDIDO, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF,
       CASE WHEN ID_CLIENTE IN (SELECT ID_CLIENTE FROM last_orders
                                WHERE ID_CLIENTE IS NOT NULL AND t < (SELECT max(t) FROM last_orders) - INTERVAL 365 DAY)
            THEN NULL ELSE ID_CLIENTE END AS ID_CLIENTE, source_file
FROM order_rows
