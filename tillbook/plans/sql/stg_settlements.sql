SELECT settlement_id, transaction_id, settled_amount_cents, settlement_currency, fx_rate_applied, settled_at, payout_id
FROM valued_legs
