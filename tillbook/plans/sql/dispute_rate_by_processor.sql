SELECT processor_id, period_month, processor_name, count(transaction_id) AS charge_count,
    count(dispute_id) AS dispute_count, count(*) FILTER (status = 'lost') AS lost_count,
    coalesce(sum(usd), 0)::DECIMAL(28, 8) AS disputed_usd,
    ((20000 * dispute_count + charge_count) // nullif(2 * charge_count, 0) * 0.0001)::DECIMAL(28, 4) AS chargeback_rate
FROM (
    SELECT processor_id, period_month, transaction_id FROM booked WHERE transaction_type = 'charge'
    UNION ALL BY NAME
    SELECT processor_id, date_trunc('month', opened_at)::DATE AS period_month, dispute_id, status, usd
    FROM booked_disputes
)
JOIN raw_processors USING (processor_id)
GROUP BY 1, 2, 3
