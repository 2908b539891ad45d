SELECT metric_month AS metric_time__month, merchant_id AS merchant, gmv, net_revenue, take_rate,
    contribution_margin_pct, bad_debt_writeoff_usd
FROM metrics_by_merchant_month m
SEMI JOIN booked t ON t.merchant_id IS NOT DISTINCT FROM m.merchant_id AND t.period_month = m.metric_month
