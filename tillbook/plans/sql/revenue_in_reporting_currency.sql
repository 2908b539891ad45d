WITH translated AS (
    SELECT t.*, (r.usd_rate * 1000000)::HUGEINT AS millionths,
        0.01 * if(
            t.currency = 'EUR',
            gross_amount_cents,
            sign(gross_usd) * (((abs(gross_usd) * 200000000)::HUGEINT + millionths) // (2 * millionths))
        ) AS euros
    FROM booked t
    ASOF LEFT JOIN (SELECT * FROM current_rates WHERE currency = 'EUR' AND usd_rate > 0) r
        ON t.created_on >= r.rate_date
)
SELECT merchant_id, period_month,
    coalesce(sum(euros) FILTER (is_sale), 0)::DECIMAL(28, 2) AS gmv,
    coalesce(sum(euros) FILTER (transaction_type = 'refund'), 0)::DECIMAL(28, 2) AS refunds,
    count(*) - count(euros) AS untranslated_count
FROM translated
GROUP BY ALL
