SELECT merchant_id, date_trunc('month', day)::DATE AS metric_month,
    sum(sold)::DECIMAL(28, 8) AS gmv,
    sum(refunded)::DECIMAL(28, 8) AS refunds_usd,
    sum(cost)::DECIMAL(28, 8) AS processor_cost_usd,
    sum(charges)::BIGINT AS charge_count,
    sum(bad_debt)::DECIMAL(28, 8) AS bad_debt_writeoff_usd,
    sum(disputes)::BIGINT AS dispute_count,
    (gmv + coalesce(sum(refunded), 0) - coalesce(sum(bad_debt), 0))::DECIMAL(28, 8) AS net_revenue,
    (net_revenue - coalesce(sum(cost), 0))::DECIMAL(28, 8) AS gross_profit_usd,
    processor_cost_usd / nullif(gmv, 0)::DOUBLE AS take_rate,
    gross_profit_usd / nullif(net_revenue, 0)::DOUBLE AS contribution_margin_pct,
    count(disputes) / charge_count AS chargeback_rate
FROM metric_rows
GROUP BY 1, 2
