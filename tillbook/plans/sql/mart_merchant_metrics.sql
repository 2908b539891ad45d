WITH lifetimes AS (
    SELECT merchant_id, any_value(cohort_month) AS cohort_month, count(*) AS active_months,
        max(period_month) AS last_active_month, sum(net_revenue_usd) AS earned
    FROM cohort_activity
    GROUP BY ALL
)
SELECT merchant_id, merchant_name, category, status, cohort_month, active_months, last_active_month,
    coalesce(earned, 0)::DECIMAL(28, 8) AS lifetime_net_revenue_usd,
    150 AS assumed_cac_usd,
    coalesce(sign(earned) * (floor(abs(earned) * 100 + 75)::HUGEINT // 150) * 0.01, 0)::DECIMAL(28, 2)
        AS ltv_to_cac_ratio
FROM raw_merchants
LEFT JOIN lifetimes USING (merchant_id)
