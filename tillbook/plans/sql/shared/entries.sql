-- Booked transactions with their last leg, their deciding dispute and their place in the books.
WITH paid AS (
    SELECT *,
        sum(usd) OVER (PARTITION BY transaction_id)::DECIMAL(28, 8) AS settled_usd,
        sum(settled_amount_cents) OVER (PARTITION BY transaction_id) AS settled_cents,
        min(settled_at) OVER (PARTITION BY transaction_id) AS first_settled_at
    FROM valued_legs
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY settled_at DESC, settlement_id DESC) = 1
), deciding AS (
    SELECT * FROM current_disputes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY opened_at DESC, dispute_id DESC) = 1
)
SELECT t.*, p.settlement_id, p.settled_at, p.first_settled_at, p.settlement_currency, p.payout_id,
    p.settled_usd, p.settled_cents,
    d.dispute_id, d.status AS dispute_status, d.opened_at AS dispute_opened_at, d.resolved_at AS dispute_resolved_at,
    if(p.settlement_id IS NULL, 'unsettled', 'settled') AS settlement_status,
    CASE
        WHEN d.status = 'lost' AND p.settlement_id IS NOT NULL THEN 'bad_debt_writeoff'
        WHEN d.status = 'open' THEN 'pending_dispute_hold'
        WHEN t.transaction_type = 'refund' THEN 'revenue_reversal'
        WHEN t.transaction_type = 'charge' AND p.settlement_id IS NOT NULL THEN 'gross_revenue'
        ELSE 'unrecognized'
    END AS revenue_category,
    if(p.settlement_id IS NULL, 0, round(p.settled_usd - t.net_usd, 2))::DECIMAL(28, 2) AS fx_result,
    if(revenue_category = 'bad_debt_writeoff', abs(t.net_usd), 0)::DECIMAL(28, 8) AS bad_debt
FROM booked t
LEFT JOIN paid p USING (transaction_id)
LEFT JOIN deciding d USING (transaction_id)
