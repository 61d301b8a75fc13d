-- Dated versions of every order: a new one wherever a landing day's row differs from the day before.
WITH ranked AS (
  SELECT *, CAST(regexp_extract(source_file, 'dt=([0-9-]{10})', 1) AS DATE) AS day,
         row_number() OVER (PARTITION BY ID_PEDIDO, regexp_extract(source_file, 'dt=([0-9-]{10})', 1)
             ORDER BY source_file DESC NULLS LAST,
             PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
             DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn
  FROM order_rows WHERE ID_PEDIDO IS NOT NULL),
days AS (
  SELECT *, row_number() OVER w AS nth, lag(PRODUTO) OVER w AS p, lag(VALOR_UNITARIO) OVER w AS v,
         lag(QUANTIDADE) OVER w AS q, lag(DATA_CRIACAO) OVER w AS d, lag(UF) OVER w AS u, lag(ID_CLIENTE) OVER w AS c
  FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY ID_PEDIDO ORDER BY day)),
starts AS (
  SELECT * FROM days
  WHERE nth = 1 OR PRODUTO IS DISTINCT FROM p OR VALOR_UNITARIO IS DISTINCT FROM v OR QUANTIDADE IS DISTINCT FROM q
     OR DATA_CRIACAO IS DISTINCT FROM d OR UF IS DISTINCT FROM u OR ID_CLIENTE IS DISTINCT FROM c)
SELECT ID_PEDIDO, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE,
       CAST(row_number() OVER w AS INTEGER) AS version, day AS valid_from, lead(day) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY ID_PEDIDO ORDER BY day)
