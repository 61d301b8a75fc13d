-- Order ids holding at least one percent of all payment rows, with exact counts.
WITH c AS (SELECT id_pedido AS order_id, count(*) AS attempts FROM payment_rows WHERE id_pedido IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS total FROM payment_rows)
SELECT order_id, attempts, attempts / total AS share FROM c, n WHERE attempts >= 0.01 * total
