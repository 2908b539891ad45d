WITH sales AS (
    SELECT processor_id, period_month AS vintage_month, date_diff('month', period_month, first_month) AS dispute_age,
        unnest(generate_series(0, date_diff('month', period_month, DATE '2026-12-01')))::INT AS age_months
    FROM booked
    LEFT JOIN (
        SELECT transaction_id, date_trunc('month', min(opened_at)) AS first_month FROM current_disputes GROUP BY ALL
    ) USING (transaction_id)
    WHERE is_sale
)
SELECT processor_id, vintage_month, age_months, count(*) AS charge_count,
    count(*) FILTER (dispute_age <= age_months) AS disputed_count,
    disputed_count / charge_count AS disputed_share
FROM sales
GROUP BY 1, 2, 3
