-- Payment attempts numbered per order in processing order; equal times share a number.
WITH f AS (
  SELECT id_pedido AS order_id, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS processed_at,
         forma_pagamento AS payment_method,
         CASE lower(trim(status, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS status
  FROM payment_rows WHERE id_pedido IS NOT NULL)
SELECT order_id, processed_at, payment_method, status,
       CASE WHEN processed_at IS NOT NULL THEN
         CAST(rank() OVER (PARTITION BY order_id, processed_at IS NULL ORDER BY processed_at) AS INTEGER) END AS attempt_no,
       count(*) OVER (PARTITION BY order_id) AS attempts_total
FROM f
