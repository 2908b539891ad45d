SELECT merchant_id, period_month, cohort_month,
    date_diff('month', cohort_month, period_month)::INT AS months_since_signup, gmv, net_revenue_usd
FROM mart_revenue_monthly
JOIN signup_cohorts USING (merchant_id)
