SELECT run2.*, run2 IS DISTINCT FROM run1 AS changed
FROM mart_revenue_monthly run2
LEFT JOIN mart_revenue_monthly_before_2026_12_25 run1
    ON run1.merchant_id IS NOT DISTINCT FROM run2.merchant_id AND run1.period_month = run2.period_month
