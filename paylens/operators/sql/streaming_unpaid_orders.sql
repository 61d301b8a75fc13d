-- Orders without an approved payment in the 24 hours after their earliest creation time.
WITH pay AS (
  SELECT *, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t, lower(trim(status, ' ')) AS s,
         lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS legit
  FROM payment_rows),
o AS (SELECT ID_PEDIDO AS order_id, min(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) AS created_at
      FROM order_rows WHERE ID_PEDIDO IS NOT NULL AND DATA_CRIACAO IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.created_at, o.created_at + INTERVAL 24 HOUR AS deadline, count(pay.t) AS attempts
FROM o LEFT JOIN pay ON pay.id_pedido = o.order_id AND pay.t < o.created_at + INTERVAL 24 HOUR
GROUP BY 1, 2, 3 HAVING NOT coalesce(bool_or(pay.s = 'true'), false)
