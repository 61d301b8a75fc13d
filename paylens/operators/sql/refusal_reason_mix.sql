-- Refusals per issuer response code.
WITH r AS (
  SELECT nullif(upper(trim(codigo_resposta, ' ')), '') AS response_code, id_pedido,
         coalesce(lower(trim(avaliacao_fraude.fraude, E' \t\n\r')) IN ('f','false','n','no','0'), false) AS legit
  FROM payment_response_rows WHERE lower(trim(status, ' ')) = 'false')
SELECT response_code, count(*) AS refusals, count(*) FILTER (legit) AS legit_refusals,
       count(DISTINCT id_pedido) AS orders, count(*) / (SELECT count(*) FROM r) AS share
FROM r GROUP BY 1
