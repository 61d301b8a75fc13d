-- Each raw verdict spelling, its boolean reading, readability and row count.
SELECT verdict,
       CASE WHEN lower(trim(verdict, E' \t\n\r')) IN ('t','true','y','yes','1') THEN true
            WHEN lower(trim(verdict, E' \t\n\r')) IN ('f','false','n','no','0') THEN false END AS as_boolean,
       verdict IS NULL OR lower(trim(verdict, E' \t\n\r')) IN ('t','true','y','yes','1','f','false','n','no','0') AS castable,
       count(*) AS rows
FROM (SELECT avaliacao_fraude.fraude AS verdict FROM payment_rows) GROUP BY verdict
