-- Every payment row with its reason codes and validity.
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN id_pedido IS NULL OR regexp_full_match(id_pedido, '\s*') THEN 'null_order_id' END,
      CASE WHEN avaliacao_fraude.fraude IS NULL THEN 'missing_assessment' END,
      CASE WHEN avaliacao_fraude.fraude IS NOT NULL AND lower(trim(avaliacao_fraude.fraude, E' \t\n\r\f\v'))
                NOT IN ('t','true','y','yes','1','f','false','n','no','0') THEN 'bad_verdict' END,
      CASE WHEN coalesce(lower(trim(status, ' ')) NOT IN ('true', 'false'), true) THEN 'unknown_status' END,
      CASE WHEN data_processamento IS NOT NULL AND NOT (regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') IS NOT NULL) THEN 'bad_processing_time' END,
      CASE WHEN valor_pagamento IS NOT NULL AND NOT regexp_full_match(valor_pagamento, '-?[0-9]+\.[0-9]{2}') THEN 'bad_amount' END,
      CASE WHEN avaliacao_fraude.score IS NOT NULL AND NOT (regexp_full_match(trim(avaliacao_fraude.score, ' '), '[0-9]{1,3}')
                AND TRY_CAST(trim(avaliacao_fraude.score, ' ') AS INTEGER) <= 100) THEN 'bad_score' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM payment_rows)
SELECT avaliacao_fraude, data_processamento, forma_pagamento, id_pedido, status, valor_pagamento, source_file, reasons,
       len(reasons) = 0 AS valid
FROM r
