SELECT transaction_id, merchant_id, processor_id, processor_name, transaction_type, status AS transaction_status,
    currency AS txn_currency, created_at,
    (gross_amount_cents * 0.01)::DECIMAL(28, 2) AS gross_amount, gross_usd AS gross_amount_usd,
    (fee_amount_cents * 0.01)::DECIMAL(28, 2) AS fee_amount, fee_usd AS fee_amount_usd,
    (net_amount_cents * 0.01)::DECIMAL(28, 2) AS net_amount, net_usd AS net_amount_usd,
    settlement_id, settled_at, settlement_currency, payout_id, settlement_status,
    (settled_cents * 0.01)::DECIMAL(28, 2) AS settled_amount, settled_usd AS settled_amount_usd
FROM entries
