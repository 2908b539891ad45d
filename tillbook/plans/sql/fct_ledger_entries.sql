SELECT transaction_id, merchant_id, processor_id, transaction_type, currency AS txn_currency,
    created_at AS transaction_at, settlement_status, settled_at, payout_id, net_usd AS transaction_amount_usd,
    settled_usd AS settled_amount_usd, dispute_status, dispute_resolved_at, revenue_category,
    fx_result AS fx_gain_loss_usd, bad_debt AS bad_debt_writeoff_usd
FROM entries
