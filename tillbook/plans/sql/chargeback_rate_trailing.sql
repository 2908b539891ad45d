WITH daily AS (
    SELECT merchant_id, day, count(charges) AS charges, count(disputes) AS disputes
    FROM metric_rows
    WHERE coalesce(charges, disputes) IS NOT NULL
    GROUP BY ALL
)
SELECT today.merchant_id, today.day AS activity_date,
    sum(earlier.charges)::BIGINT AS charges_30d,
    sum(earlier.disputes)::BIGINT AS disputes_30d,
    disputes_30d / nullif(charges_30d, 0) AS chargeback_rate_30d
FROM daily today
JOIN daily earlier ON earlier.merchant_id = today.merchant_id AND today.day - earlier.day BETWEEN 0 AND 29
GROUP BY 1, 2
