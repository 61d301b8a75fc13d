-- Hourly attempts, refusals and legitimate refusals per raw method over the whole payment stream.
WITH f AS (
  SELECT time_bucket(INTERVAL 1 HOUR, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S')) AS ws,
         forma_pagamento AS payment_method, lower(trim(status, ' ')) AS s,
         lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS legit
  FROM payment_rows WHERE data_processamento IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, payment_method, count(*) AS attempts,
       count(*) FILTER (WHERE s = 'false') AS refused, count(*) FILTER (WHERE s = 'false' AND legit) AS legit_refused
FROM f GROUP BY ALL
