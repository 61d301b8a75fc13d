-- Price and quantity texts with the rounded order total.
SELECT VALOR_UNITARIO, QUANTIDADE,
       CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS order_total
FROM order_rows
