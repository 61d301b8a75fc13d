-- Creation instants with their calendar years.
SELECT strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date,
       CAST(year(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) AS INTEGER) AS year
FROM order_rows
