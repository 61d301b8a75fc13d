-- Payments whose amount is missing, unreadable or equal to none of the order's totals.
WITH totals AS (
  SELECT order_id, list_sort(list(total)) AS order_totals FROM (
    SELECT DISTINCT ID_PEDIDO AS order_id,
           CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS total
    FROM order_rows WHERE ID_PEDIDO IS NOT NULL) WHERE total IS NOT NULL GROUP BY order_id),
p AS (
  SELECT id_pedido AS order_id, data_processamento, valor_pagamento AS raw_amount,
         CASE WHEN regexp_full_match(valor_pagamento, '-?[0-9]+\.[0-9]{2}') THEN CAST(valor_pagamento AS DECIMAL(12,2)) END AS amount
  FROM payment_rows)
SELECT p.order_id, p.data_processamento, p.raw_amount, p.amount, t.order_totals,
       CASE WHEN p.raw_amount IS NULL THEN 'missing' WHEN p.amount IS NULL THEN 'unparsed' ELSE 'different' END AS issue
FROM p JOIN totals t ON t.order_id = p.order_id
WHERE p.raw_amount IS NULL OR p.amount IS NULL OR NOT list_contains(t.order_totals, p.amount)
