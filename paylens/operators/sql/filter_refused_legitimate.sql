-- Conformed payments refused while the verdict reads false.
SELECT * FROM (
  SELECT id_pedido AS order_id, forma_pagamento AS payment_method,
         CASE lower(trim(status, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS payment_status,
         avaliacao_fraude.fraude AS fraud_flag,
         strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS processing_date
  FROM payment_rows)
WHERE payment_status = false
  AND lower(trim(fraud_flag, E' \t\n\r')) IN ('f', 'false', 'n', 'no', '0')
