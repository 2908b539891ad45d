WITH activity AS (
    SELECT merchant_id, period_month, bool_or(transaction_type = 'charge' AND status = 'captured') AS charged
    FROM booked
    GROUP BY ALL
)
SELECT cohort_month, period_month, date_diff('month', cohort_month, period_month)::INT AS months_since_signup,
    count(*) AS cohort_size, count(activity.merchant_id) AS active_merchants,
    count(*) FILTER (charged) AS charging_merchants, active_merchants / cohort_size AS retention_rate
FROM signup_cohorts
JOIN (SELECT DISTINCT period_month FROM booked) ON period_month >= cohort_month
LEFT JOIN activity USING (merchant_id, period_month)
GROUP BY 1, 2
