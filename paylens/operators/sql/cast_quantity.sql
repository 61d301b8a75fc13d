-- Quantity texts with their integer readings.
SELECT QUANTIDADE AS text, CAST(QUANTIDADE AS INTEGER) AS value FROM order_rows
