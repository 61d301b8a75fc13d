-- Share of current orders whose customer orders again within 90 days, by payment outcome.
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
o AS (SELECT ID_PEDIDO, ID_CLIENTE, strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS t FROM current_orders
      WHERE ID_CLIENTE IS NOT NULL AND DATA_CRIACAO IS NOT NULL),
p AS (SELECT id_pedido, bool_or(s = 'true') AS approved, bool_or(s = 'false' AND legit) AS refused FROM pay GROUP BY 1),
n AS (SELECT o.ID_PEDIDO, o.t, min(l.t) AS next_at FROM o
      LEFT JOIN o l ON l.ID_CLIENTE = o.ID_CLIENTE AND l.t > o.t AND l.t <= o.t + INTERVAL 90 DAY GROUP BY 1, 2)
SELECT CASE WHEN approved THEN 'approved' WHEN refused THEN 'refused_legitimate' ELSE 'other' END AS outcome,
       count(*) AS orders, count(next_at) AS returned, count(next_at) / count(*) AS return_rate
FROM n LEFT JOIN p ON p.id_pedido = n.ID_PEDIDO
WHERE n.t <= (SELECT max(t) FROM o) - INTERVAL 90 DAY GROUP BY 1
