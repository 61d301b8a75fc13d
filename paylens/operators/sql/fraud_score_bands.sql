-- Attempts and refusals per score band of ten and verdict reading.
WITH f AS (
  SELECT trim(avaliacao_fraude.score, ' ') AS sc, lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) AS v,
         lower(trim(status, ' ')) AS s
  FROM payment_rows),
g AS (
  SELECT CAST(least(floor(CAST(sc AS INTEGER) / 10) * 10, 90) AS INTEGER) AS band,
         CASE WHEN v IN ('t','true','y','yes','1') THEN true WHEN v IN ('f','false','n','no','0') THEN false END AS verdict, s
  FROM f WHERE regexp_full_match(sc, '[0-9]{1,3}') AND CAST(sc AS INTEGER) <= 100)
SELECT band, verdict, count(*) AS attempts, count(*) FILTER (WHERE s = 'false') AS refused FROM g GROUP BY ALL
