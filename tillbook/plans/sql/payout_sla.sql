WITH lags AS (
    SELECT processor_id, date_trunc('month', settled_at)::DATE AS settled_month, payout_delay_days,
        (settled_at::DATE - created_on)::INT AS lag
    FROM valued_legs
    JOIN booked USING (transaction_id)
)
SELECT processor_id, settled_month, count(*) AS leg_count,
    sum((lag > payout_delay_days)::INT)::BIGINT AS late_count,
    avg(lag) AS mean_lag_days,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS median_lag_days,
    list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag_days,
    max(lag) AS max_lag_days
FROM lags
GROUP BY 1, 2
