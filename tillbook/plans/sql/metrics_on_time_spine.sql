WITH spine AS (
    SELECT unnest(range(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS date_day, category
    FROM (SELECT category FROM raw_merchants UNION SELECT NULL)
), daily AS (
    SELECT date_day, spine.category,
        coalesce(sum(sold), 0)::DECIMAL(28, 8) AS gmv,
        coalesce(sum(refunded), 0)::DECIMAL(28, 8) AS refunds_usd,
        count(charges) AS charge_count,
        count(disputes) AS dispute_count
    FROM spine
    LEFT JOIN metric_rows m ON m.day = date_day AND m.category IS NOT DISTINCT FROM spine.category
    GROUP BY ALL
)
SELECT *,
    sum(gmv) OVER (PARTITION BY category, month(date_day) ORDER BY date_day)::DECIMAL(28, 8) AS gmv_month_to_date
FROM daily
