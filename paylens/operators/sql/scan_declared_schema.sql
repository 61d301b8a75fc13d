-- The orders table as read with its declared schema.
SELECT * FROM order_rows
