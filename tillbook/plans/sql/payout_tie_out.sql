SELECT payout_id, settlement_currency, count(*) AS leg_count,
    min(settled_at) AS first_settled_at, max(settled_at) AS last_settled_at,
    sum(settled_amount_cents)::BIGINT AS payout_cents,
    sum(usd)::DECIMAL(28, 8) AS payout_usd,
    coalesce(sum(usd) FILTER (t.transaction_id IS NOT NULL), 0)::DECIMAL(28, 8) AS ledger_usd,
    count(*) FILTER (t.transaction_id IS NULL) AS unmatched_legs,
    abs(payout_usd - ledger_usd) <= 0.01 AS ties_out
FROM valued_legs
LEFT JOIN booked t USING (transaction_id)
GROUP BY 1, 2
