WITH cells AS (
    SELECT DISTINCT merchant_id, unnest([period_month, (period_month + INTERVAL 1 MONTH)::DATE]) AS period_month
    FROM mart_revenue_monthly
)
SELECT c.merchant_id, c.period_month,
    coalesce(b.net_revenue_usd, 0) AS net_revenue_usd,
    (coalesce(b.gmv, 0) - coalesce(a.gmv, 0))::DECIMAL(28, 8) AS gmv_change,
    (coalesce(b.refunds_usd, 0) - coalesce(a.refunds_usd, 0))::DECIMAL(28, 8) AS refund_change,
    (coalesce(b.bad_debt_writeoff_usd, 0) - coalesce(a.bad_debt_writeoff_usd, 0))::DECIMAL(28, 8) AS bad_debt_change,
    (gmv_change + refund_change - bad_debt_change)::DECIMAL(28, 8) AS net_change
FROM cells c
LEFT JOIN mart_revenue_monthly a
    ON a.merchant_id IS NOT DISTINCT FROM c.merchant_id AND a.period_month = c.period_month - INTERVAL 1 MONTH
LEFT JOIN mart_revenue_monthly b ON b.merchant_id IS NOT DISTINCT FROM c.merchant_id AND b.period_month = c.period_month
WHERE c.period_month <= (SELECT max(period_month) FROM mart_revenue_monthly)
