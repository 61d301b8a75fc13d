-- Per customer of current orders: attempts, refusals and the latest refusal.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_PEDIDO ORDER BY source_file DESC NULLS LAST,
               PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
               DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn
    FROM order_rows WHERE ID_PEDIDO IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT id_pedido AS order_id, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t, lower(trim(status, ' ')) AS s,
         lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS legit
  FROM payment_rows)
SELECT c.ID_CLIENTE AS customer_id, count(DISTINCT c.ID_PEDIDO) AS orders, count(*) AS attempts,
       count(*) FILTER (WHERE f.s = 'false') AS refused,
       count(*) FILTER (WHERE f.s = 'false' AND f.legit) AS legit_refused,
       max(f.t) FILTER (WHERE f.s = 'false') AS last_refused_at
FROM current c JOIN f ON f.order_id = c.ID_PEDIDO
WHERE c.ID_CLIENTE IS NOT NULL
GROUP BY c.ID_CLIENTE
