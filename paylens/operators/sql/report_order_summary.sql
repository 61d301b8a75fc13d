-- The 2025 refused-legitimate report collapsed to one row per order id.
WITH r AS (
  SELECT o.ID_PEDIDO AS order_id, o.UF AS state,
         CAST(CAST(o.VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(o.QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total,
         strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS order_date
  FROM order_rows o JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
  WHERE year(strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) = 2025
    AND lower(trim(p.status, ' ')) = 'false'
    AND lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f', 'false', 'n', 'no', '0'))
SELECT order_id, count(*) AS report_rows,
       count(DISTINCT (state, order_total, order_date)) AS versions,
       max(order_total) AS max_order_total, min(order_date) AS first_order_date
FROM r GROUP BY order_id
