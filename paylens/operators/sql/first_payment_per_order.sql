-- Each order's earliest dated attempt, ties by method then status text (NULL last).
WITH f AS (
  SELECT id_pedido AS order_id, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t,
         forma_pagamento AS m, status AS s
  FROM payment_rows WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY t, m NULLS LAST, s NULLS LAST) AS rn FROM f)
SELECT order_id, t AS first_processed, m AS first_method, s AS first_status_text,
       CASE lower(trim(s, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS first_status
FROM ranked WHERE rn = 1
