-- Payments with response codes: files sent again as they were sent, all others without a code.
SELECT avaliacao_fraude, codigo_resposta, data_processamento, forma_pagamento, id_pedido, status, valor_pagamento, source_file
FROM payment_response_rows
UNION ALL
SELECT avaliacao_fraude, NULL, data_processamento, forma_pagamento, id_pedido, status, valor_pagamento, source_file
FROM payment_rows WHERE source_file NOT IN (SELECT source_file FROM payment_response_rows)
