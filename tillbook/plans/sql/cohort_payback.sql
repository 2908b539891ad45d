SELECT c.cohort_month, p.period_month, c.cohort_size,
    coalesce(sum(net_revenue_usd), 0)::DECIMAL(28, 8) AS cumulative_net_revenue_usd,
    cumulative_net_revenue_usd::DOUBLE / (150 * c.cohort_size) AS ltv_to_cac
FROM (SELECT cohort_month, count(*) AS cohort_size FROM signup_cohorts GROUP BY ALL) c
JOIN (SELECT DISTINCT period_month FROM booked) p ON p.period_month >= c.cohort_month
LEFT JOIN cohort_activity a ON a.cohort_month = c.cohort_month AND a.period_month <= p.period_month
GROUP BY 1, 2, 3
