SELECT file_name, line_no,
    record['settlement_id'] AS settlement_id,
    record['transaction_id'] AS transaction_id,
    record['settled_amount_cents']::BIGINT AS settled_amount_cents,
    record['settlement_currency'] AS settlement_currency,
    record['fx_rate_applied']::DECIMAL(18, 6) AS fx_rate_applied,
    record['settled_at']::TIMESTAMP AS settled_at,
    record['payout_id'] AS payout_id,
    received_at AS loaded_at
FROM judged_lines
WHERE feed = 'settlements' AND fault IS NULL
