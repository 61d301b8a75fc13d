-- Refusal rate by hour of day and raw method.
WITH f AS (
  SELECT CAST(hour(strptime(data_processamento, '%Y-%m-%dT%H:%M:%S')) AS INTEGER) AS hour,
         forma_pagamento AS payment_method, lower(trim(status, ' ')) AS s
  FROM payment_rows WHERE data_processamento IS NOT NULL)
SELECT hour, payment_method, count(*) AS attempts, count(*) FILTER (WHERE s IN ('true','false')) AS known,
       count(*) FILTER (WHERE s = 'false') AS refused,
       CASE WHEN count(*) FILTER (WHERE s IN ('true','false')) > 0
            THEN count(*) FILTER (WHERE s = 'false') / count(*) FILTER (WHERE s IN ('true','false')) END AS refusal_rate
FROM f GROUP BY hour, payment_method
