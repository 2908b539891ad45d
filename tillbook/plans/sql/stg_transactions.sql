SELECT transaction_id, merchant_id, processor_id, transaction_type, gross_amount_cents, currency, fee_amount_cents,
    gross_amount_cents - fee_amount_cents AS net_amount_cents, status, created_at
FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
