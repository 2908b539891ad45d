SELECT m.merchant_id, m.metric_month AS period_month, t.net_revenue_usd AS mart_net_revenue,
    m.net_revenue AS metric_net_revenue,
    CASE
        WHEN t.period_month IS NULL THEN 'not_in_mart'
        WHEN coalesce(abs(t.net_revenue_usd - m.net_revenue) > 0.0001, true) THEN 'net_revenue'
        WHEN coalesce(abs(t.take_rate - m.take_rate) > 0.0001, t.take_rate IS DISTINCT FROM m.take_rate)
            THEN 'take_rate'
        WHEN coalesce(
            abs(t.contribution_margin_pct - m.contribution_margin_pct) > 0.0001,
            t.contribution_margin_pct IS DISTINCT FROM m.contribution_margin_pct
        ) THEN 'contribution_margin_pct'
        WHEN coalesce(
            abs(t.chargeback_rate - m.chargeback_rate) > 0.0001, t.chargeback_rate IS DISTINCT FROM m.chargeback_rate
        ) THEN 'chargeback_rate'
        ELSE 'agree'
    END AS verdict
FROM metrics_by_merchant_month m
LEFT JOIN mart_revenue_monthly t ON t.merchant_id IS NOT DISTINCT FROM m.merchant_id AND t.period_month = m.metric_month
