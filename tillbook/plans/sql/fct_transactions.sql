SELECT transaction_id, merchant_id, processor_id, transaction_type, status AS transaction_status,
    currency AS txn_currency, created_at, created_on AS transaction_date, gross_usd AS gross_amount_usd,
    fee_usd AS fee_amount_usd, net_usd AS net_amount_usd, settlement_status, settled_at,
    settled_usd AS settled_amount_usd
FROM entries
