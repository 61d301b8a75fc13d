-- Verdict texts with their boolean readings.
SELECT avaliacao_fraude.fraude AS text,
       CASE WHEN lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('t','true','y','yes','1') THEN true
            WHEN lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') THEN false END AS value
FROM payment_rows
