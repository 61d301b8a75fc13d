-- Each raw status spelling, its reading and its row count.
SELECT status, CASE lower(trim(status, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS parsed,
       count(*) AS rows
FROM payment_rows GROUP BY status
