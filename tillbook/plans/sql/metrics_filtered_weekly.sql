SELECT date_trunc('week', day)::DATE AS metric_week,
    sum(sold)::DECIMAL(28, 8) AS gmv,
    sum(charges)::BIGINT AS charge_count,
    sum(disputes)::BIGINT AS dispute_count,
    sum(cost) / nullif(gmv, 0)::DOUBLE AS take_rate,
    count(disputes) / charge_count AS chargeback_rate
FROM metric_rows
WHERE merchant_status = 'active' AND country IN ('US', 'CA') AND day BETWEEN DATE '2026-04-01' AND DATE '2026-09-30'
GROUP BY 1
