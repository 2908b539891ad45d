SELECT settlement_id, transaction_id, payout_id, settled_at, settlement_currency,
    (settled_amount_cents * 0.01)::DECIMAL(28, 2) AS settled_amount,
    coalesce(quoted_rate, 1)::DECIMAL(18, 6) AS usd_rate, usd AS settled_amount_usd
FROM valued_legs
