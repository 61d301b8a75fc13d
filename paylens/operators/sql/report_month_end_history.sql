-- Report figures per order month, from the rows that had landed by each month's end.
WITH o AS (SELECT *, CAST(regexp_extract(source_file, 'dt=([0-9-]{10})', 1) AS DATE) AS day FROM order_rows),
p AS (SELECT id_pedido AS paid_id, CAST(regexp_extract(source_file, 'dt=([0-9-]{10})', 1) AS DATE) AS day,
             lower(trim(status, ' ')) = 'false' AND lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0') AS refused
      FROM payment_rows),
cutoffs AS (SELECT DISTINCT last_day(day) AS cutoff FROM (SELECT day FROM o UNION ALL SELECT day FROM p)),
standing AS (
  SELECT cutoff, o.*, row_number() OVER (PARTITION BY cutoff, ID_PEDIDO ORDER BY source_file DESC NULLS LAST,
             PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
             DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn
  FROM cutoffs JOIN o ON day <= cutoff WHERE ID_PEDIDO IS NOT NULL),
per_order AS (
  SELECT cutoff, ID_PEDIDO, strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS t, count(*) AS n,
         CAST(CAST(VALOR_UNITARIO AS DECIMAL(12,2)) * CAST(QUANTIDADE AS INTEGER) AS DECIMAL(12,2)) AS total
  FROM standing JOIN p ON p.paid_id = standing.ID_PEDIDO AND p.day <= cutoff AND refused WHERE rn = 1
  GROUP BY ALL)
SELECT cutoff, CAST(date_trunc('month', t) AS DATE) AS order_month, CAST(sum(n) AS BIGINT) AS pairs, count(*) AS orders,
       CAST(sum(total) AS DECIMAL(22,2)) AS value
FROM per_order WHERE year(t) = 2025 GROUP BY 1, 2
