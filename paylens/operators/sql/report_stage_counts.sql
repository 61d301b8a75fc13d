-- Row counts at each stage of the 2025 report run.
WITH q AS (
  SELECT * FROM payment_rows
  WHERE lower(trim(status, ' ')) = 'false'
    AND lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f', 'false', 'n', 'no', '0')),
r AS (
  SELECT o.ID_PEDIDO AS order_id, o.UF AS state
  FROM order_rows o JOIN q ON q.id_pedido = o.ID_PEDIDO
  WHERE year(strptime(o.DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) = 2025)
SELECT 'orders_read' AS stage, 1 AS seq, (SELECT count(*) FROM order_rows) AS rows
UNION ALL SELECT 'orders_in_year', 2, (SELECT count(*) FROM order_rows WHERE year(strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S')) = 2025)
UNION ALL SELECT 'payments_read', 3, (SELECT count(*) FROM payment_rows)
UNION ALL SELECT 'payments_qualifying', 4, (SELECT count(*) FROM q)
UNION ALL SELECT 'report_rows', 5, (SELECT count(*) FROM r)
UNION ALL SELECT 'report_orders', 6, (SELECT count(DISTINCT order_id) FROM r)
UNION ALL SELECT 'report_null_state', 7, (SELECT count(*) FROM r WHERE state IS NULL)
