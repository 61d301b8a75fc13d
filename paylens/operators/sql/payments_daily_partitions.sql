-- Every payment, typed, with the day its file landed.
SELECT avaliacao_fraude, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS data_processamento, forma_pagamento,
       id_pedido, CASE lower(trim(status, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS status,
       valor_pagamento, source_file, CAST(regexp_extract(source_file, 'dt=([0-9-]{10})', 1) AS DATE) AS landing_day
FROM payment_rows
