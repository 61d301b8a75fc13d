-- Payment rows repeated in every field, with their copy count.
SELECT avaliacao_fraude, data_processamento, forma_pagamento, id_pedido, status, valor_pagamento, source_file,
       count(*) AS copies
FROM payment_rows
GROUP BY ALL HAVING count(*) >= 2
