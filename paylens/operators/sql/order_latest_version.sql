-- One current row per order id: the greatest landing file, then the greatest data tuple (NULL lowest).
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ID_PEDIDO ORDER BY source_file DESC NULLS LAST,
             PRODUTO DESC NULLS LAST, VALOR_UNITARIO DESC NULLS LAST, QUANTIDADE DESC NULLS LAST,
             DATA_CRIACAO DESC NULLS LAST, UF DESC NULLS LAST, ID_CLIENTE DESC NULLS LAST) AS rn,
         count(DISTINCT (PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE))
             OVER (PARTITION BY ID_PEDIDO) AS versions
  FROM order_rows WHERE ID_PEDIDO IS NOT NULL)
SELECT ID_PEDIDO, PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE, source_file, versions
FROM ranked WHERE rn = 1
