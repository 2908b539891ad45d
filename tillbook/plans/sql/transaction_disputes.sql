SELECT dispute_id, transaction_id, reason, status AS dispute_status, amount AS dispute_amount, opened_at, resolved_at,
    merchant_id, processor_id, settlement_status, settled_usd AS settled_amount_usd, usd AS dispute_amount_usd,
    row_number() OVER (PARTITION BY transaction_id ORDER BY opened_at DESC, dispute_id DESC) = 1 AS is_deciding
FROM booked_disputes
