-- Unit price texts with their decimal(12,2) readings.
SELECT VALOR_UNITARIO AS text, CAST(VALOR_UNITARIO AS DECIMAL(12,2)) AS value FROM order_rows
