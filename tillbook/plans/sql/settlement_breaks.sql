SELECT l.transaction_id,
    CASE
        WHEN count(t.transaction_id) = 0 THEN 'unknown_transaction'
        WHEN count(p.processor_id) = 0 THEN 'unlisted_processor'
        WHEN bool_or(t.status = 'failed') THEN 'failed_but_settled'
        WHEN bool_or(l.settled_at < t.created_at) THEN 'settled_before_created'
        WHEN bool_or((l.settlement_currency = t.currency) IS NOT TRUE) THEN NULL
        WHEN abs(sum(l.settled_amount_cents)) > abs(t.net_amount_cents) THEN 'overpaid'
        WHEN abs(sum(l.settled_amount_cents)) < abs(t.net_amount_cents) THEN 'underpaid'
    END AS break_type,
    count(*) AS leg_count,
    sum(l.settled_amount_cents)::BIGINT AS settled_cents,
    t.net_amount_cents AS expected_cents
FROM valued_legs l
LEFT JOIN stg_transactions t ON t.transaction_id = l.transaction_id
LEFT JOIN raw_processors p ON p.processor_id = t.processor_id
GROUP BY l.transaction_id, t.net_amount_cents
HAVING break_type IS NOT NULL
