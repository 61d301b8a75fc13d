-- Raw verdict texts lifted out of the fraud assessment.
SELECT avaliacao_fraude.fraude AS fraud_flag FROM payment_rows
