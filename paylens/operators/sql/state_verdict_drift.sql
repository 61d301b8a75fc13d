-- Refused order-payment pairs per state and processing month, and the share judged legitimate.
WITH p AS (
  SELECT o.UF AS state, CAST(date_trunc('month', strptime(p.data_processamento, '%Y-%m-%dT%H:%M:%S')) AS DATE) AS month,
         lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS legit
  FROM order_rows o JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO
  WHERE lower(trim(p.status, ' ')) = 'false' AND p.data_processamento IS NOT NULL)
SELECT state, month, count(*) AS refused, count(*) FILTER (WHERE legit) AS legit_refused,
       count(*) FILTER (WHERE legit) / count(*) AS legit_share
FROM p GROUP BY state, month
