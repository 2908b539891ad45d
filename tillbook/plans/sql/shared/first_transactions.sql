SELECT * FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) = 1
