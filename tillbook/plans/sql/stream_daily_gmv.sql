SELECT merchant_id, created_on AS transaction_date,
    coalesce(sum(gross_usd) FILTER (is_sale), 0)::DECIMAL(28, 8) AS gmv,
    coalesce(sum(gross_usd) FILTER (transaction_type = 'refund'), 0)::DECIMAL(28, 8) AS refunds_usd,
    coalesce(sum(fee_usd) FILTER (is_sale), 0)::DECIMAL(28, 8) AS processor_cost_usd,
    count(*) FILTER (transaction_type = 'charge') AS charge_count
FROM booked
GROUP BY ALL
