SELECT grouping(metric_quarter) = 1 AS all_quarters, grouping(processor_id) = 1 AS all_processors,
    grouping(currency) = 1 AS all_currencies, metric_quarter, processor_id, currency,
    sum(gross_usd)::DECIMAL(28, 8) AS gmv,
    coalesce(sum(fee_usd), 0)::DECIMAL(28, 8) AS processor_cost_usd,
    count(DISTINCT merchant_id) AS merchant_count,
    processor_cost_usd / nullif(gmv, 0)::DOUBLE AS take_rate
FROM (SELECT *, date_trunc('quarter', created_at)::DATE AS metric_quarter FROM booked WHERE is_sale)
GROUP BY CUBE (metric_quarter, processor_id, currency)
HAVING count(*) > 0
