-- Current orders of 2025 refused although legitimate and never paid.
WITH current_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_PEDIDO ORDER BY source_file DESC NULLS LAST,
             PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
             DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn
    FROM order_rows WHERE ID_PEDIDO IS NOT NULL) WHERE rn = 1),
pay AS (
  SELECT *, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t, lower(trim(status, ' ')) AS s,
         lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS legit
  FROM payment_rows),
p AS (SELECT id_pedido AS paid_id, count(*) FILTER (s = 'false' AND legit) AS refusals, max(t) FILTER (s = 'false' AND legit) AS last_at,
             coalesce(bool_or(s = 'true'), false) AS approved FROM pay GROUP BY 1)
SELECT ID_PEDIDO AS order_id, ID_CLIENTE AS customer_id, PRODUTO AS product, UF AS state,
       CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total,
       strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date, refusals, last_at AS last_refused_at
FROM current_orders JOIN p ON p.paid_id = current_orders.ID_PEDIDO
WHERE refusals > 0 AND NOT approved AND year(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) = 2025
