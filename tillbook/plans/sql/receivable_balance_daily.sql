WITH daily AS (
    SELECT merchant_id, balance_date,
        coalesce(sum(net_usd), 0)::DECIMAL(28, 8) AS booked_usd,
        coalesce(sum(usd), 0)::DECIMAL(28, 8) AS settled_usd
    FROM (
        SELECT merchant_id, created_on AS balance_date, net_usd FROM booked WHERE status <> 'failed'
        UNION ALL BY NAME
        SELECT merchant_id, settled_at::DATE AS balance_date, usd FROM valued_legs JOIN booked USING (transaction_id)
    )
    GROUP BY ALL
)
SELECT *,
    sum(booked_usd - settled_usd) OVER (PARTITION BY merchant_id ORDER BY balance_date)::DECIMAL(28, 8) AS balance_usd
FROM daily
