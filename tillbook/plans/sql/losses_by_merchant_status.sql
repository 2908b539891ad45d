SELECT period_month, v.merchant_status AS status_then, m.status AS status_now, count(*) AS transaction_count,
    count(dispute_id) AS disputed_count, coalesce(sum(bad_debt), 0)::DECIMAL(28, 8) AS bad_debt_writeoff_usd
FROM entries t
JOIN ledger_status_as_of v USING (transaction_id)
LEFT JOIN raw_merchants m ON m.merchant_id = t.merchant_id
GROUP BY ALL
