-- Status texts trimmed of spaces and lower-cased.
SELECT status AS text, lower(trim(status, ' ')) AS value FROM payment_rows
