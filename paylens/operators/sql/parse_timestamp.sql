-- Creation time texts with their instants.
SELECT DATA_CRIACAO AS text, strptime(DATA_CRIACAO, '%Y-%m-%dT%H:%M:%S') AS value FROM order_rows
