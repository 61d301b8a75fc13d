-- Status texts with their three-valued readings.
SELECT status AS text, CASE lower(trim(status, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS value
FROM payment_rows
