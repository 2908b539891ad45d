SELECT period_month AS metric_month, processor_id, currency AS txn_currency, transaction_type,
    status AS transaction_status, count(*) AS transaction_count,
    sum(gross_usd)::DECIMAL(28, 8) AS gross_amount_usd,
    sum(fee_usd)::DECIMAL(28, 8) AS fee_amount_usd,
    sum(net_usd)::DECIMAL(28, 8) AS net_amount_usd
FROM booked
GROUP BY ALL
