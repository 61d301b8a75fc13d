-- Each distinct payment row once.
SELECT DISTINCT avaliacao_fraude, data_processamento, forma_pagamento, id_pedido, status, valor_pagamento, source_file
FROM payment_rows
