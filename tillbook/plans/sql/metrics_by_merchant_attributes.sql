SELECT date_trunc('quarter', day)::DATE AS metric_quarter, category, country,
    sum(sold)::DECIMAL(28, 8) AS gmv,
    (gmv + coalesce(sum(refunded), 0) - coalesce(sum(bad_debt), 0))::DECIMAL(28, 8) AS net_revenue,
    count(disputes) / sum(charges) AS chargeback_rate
FROM metric_rows
GROUP BY 1, 2, 3
