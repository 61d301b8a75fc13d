-- Daily attempts by outcome, with an undated row group.
WITH f AS (
  SELECT CAST(strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS DATE) AS day, lower(trim(status, ' ')) AS s,
         lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS legit
  FROM payment_rows)
SELECT day, count(*) AS attempts, count(*) FILTER (WHERE s = 'true') AS approved,
       count(*) FILTER (WHERE s = 'false') AS refused,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('true','false')) AS unknown,
       count(*) FILTER (WHERE s = 'false' AND legit) AS legit_refused
FROM f GROUP BY day
