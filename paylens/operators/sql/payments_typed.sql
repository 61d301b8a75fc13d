-- The payments feed typed: processing instant and three-valued status.
SELECT avaliacao_fraude, strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS data_processamento,
       forma_pagamento, id_pedido,
       CASE lower(trim(status, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS status,
       valor_pagamento
FROM payment_rows
