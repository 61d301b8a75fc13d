-- Every payment with what its customer had tried strictly before it.
WITH current_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_PEDIDO ORDER BY source_file DESC NULLS LAST,
             PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
             DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn
    FROM order_rows WHERE ID_PEDIDO IS NOT NULL) WHERE rn = 1),
d AS (SELECT DISTINCT avaliacao_fraude IS NULL AS none, avaliacao_fraude, data_processamento, forma_pagamento,
             id_pedido AS paid_id, status, valor_pagamento FROM payment_rows WHERE data_processamento IS NOT NULL),
p AS (SELECT row_number() OVER () AS n, ID_CLIENTE AS customer_id, paid_id AS order_id, forma_pagamento AS payment_method,
             strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS t,
             CASE lower(trim(status, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS status,
             lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('t','true','y','yes','1') AS fraud
      FROM d JOIN current_orders ON paid_id = ID_PEDIDO WHERE ID_CLIENTE IS NOT NULL)
SELECT p.customer_id, p.order_id, p.payment_method, p.t AS processed_at, p.status, p.fraud, count(h.n) AS attempts_before,
       count(h.n) FILTER (NOT h.status) AS refused_before,
       count(DISTINCT h.order_id) FILTER (h.t >= p.t - INTERVAL 24 HOUR) AS orders_24h,
       CAST(epoch(p.t) - epoch(max(h.t)) AS BIGINT) AS seconds_since_last
FROM p LEFT JOIN p h ON h.customer_id = p.customer_id AND h.t < p.t
GROUP BY p.n, p.customer_id, p.order_id, p.payment_method, p.t, p.status, p.fraud
