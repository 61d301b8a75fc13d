-- Per raw state, over all order-payment pairs: refusal counts and rate.
WITH p AS (
  SELECT o.UF AS state, lower(trim(p.status, ' ')) AS s,
         lower(trim(p.avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS legit
  FROM order_rows o JOIN payment_rows p ON p.id_pedido = o.ID_PEDIDO)
SELECT state, count(*) AS pairs, count(*) FILTER (WHERE s IN ('true','false')) AS known,
       count(*) FILTER (WHERE s = 'false') AS refused,
       count(*) FILTER (WHERE s = 'false' AND legit) AS legit_refused,
       CASE WHEN count(*) FILTER (WHERE s IN ('true','false')) > 0
            THEN count(*) FILTER (WHERE s = 'false') / count(*) FILTER (WHERE s IN ('true','false')) END AS refusal_rate
FROM p GROUP BY state
