WITH monthly AS (
    SELECT period_month, merchant_id, sum(gross_usd)::DECIMAL(28, 8) AS gmv,
        nullif(greatest(sum(sum(gross_usd)) OVER (PARTITION BY period_month), 0), 0)::DOUBLE AS platform
    FROM booked
    WHERE is_sale
    GROUP BY 1, 2
)
SELECT period_month, row_number() OVER w::INT AS gmv_rank, merchant_id, merchant_name, gmv,
    gmv / platform AS gmv_share, sum(gmv) OVER w / platform AS cumulative_share
FROM monthly
LEFT JOIN raw_merchants USING (merchant_id)
WHERE merchant_id IS NOT NULL
WINDOW w AS (PARTITION BY period_month ORDER BY gmv DESC, merchant_id)
QUALIFY gmv_rank <= 10
