SELECT file_name, line_no,
    record['dispute_id'] AS dispute_id,
    record['transaction_id'] AS transaction_id,
    record['reason'] AS reason,
    record['status'] AS status,
    record['amount_cents']::BIGINT AS amount_cents,
    record['opened_at']::TIMESTAMP AS opened_at,
    record['resolved_at']::TIMESTAMP AS resolved_at,
    received_at AS loaded_at
FROM judged_lines
WHERE feed = 'disputes' AND fault IS NULL
