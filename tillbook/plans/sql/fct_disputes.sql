SELECT dispute_id, transaction_id, merchant_id, processor_id, reason, status AS dispute_status,
    amount AS dispute_amount, opened_at, resolved_at, (resolved_at::DATE - opened_at::DATE)::INT AS days_to_resolve,
    settlement_status AS transaction_settlement_status
FROM booked_disputes
