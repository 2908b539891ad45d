WITH filed AS (
    SELECT * FROM raw_disputes QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY loaded_at) = 1
), happenings (merchant_id, moment, is_dispute) AS (
    SELECT merchant_id, created_at, false FROM first_transactions WHERE transaction_type = 'charge'
    UNION ALL
    SELECT merchant_id, opened_at, true FROM filed JOIN first_transactions USING (transaction_id)
)
SELECT merchant_id, period_start,
    count(*) FILTER (NOT is_dispute) AS charge_count,
    count(*) FILTER (is_dispute) AS dispute_count,
    dispute_count / nullif(charge_count, 0) AS chargeback_rate
FROM (SELECT *, date_trunc('week', moment)::DATE - unnest([0, 7, 14, 21]) AS period_start FROM happenings)
WHERE merchant_id IS NOT NULL
GROUP BY 1, 2
HAVING dispute_count >= 2 AND dispute_count * 20 > charge_count
