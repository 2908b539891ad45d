SELECT file_name, line_no,
    record['transaction_id'] AS transaction_id,
    record['merchant_id'] AS merchant_id,
    record['processor_id'] AS processor_id,
    record['transaction_type'] AS transaction_type,
    record['gross_amount_cents']::BIGINT AS gross_amount_cents,
    record['currency'] AS currency,
    record['fee_amount_cents']::BIGINT AS fee_amount_cents,
    record['status'] AS status,
    record['created_at']::TIMESTAMP AS created_at,
    received_at AS loaded_at
FROM judged_lines
WHERE feed = 'transactions' AND fault IS NULL
