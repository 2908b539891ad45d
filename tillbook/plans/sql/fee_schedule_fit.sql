-- The normal equations, solved on whole numbers.
WITH billed AS (
    SELECT processor_id, currency, gross_amount_cents::HUGEINT AS gross, fee_amount_cents::HUGEINT AS fee
    FROM booked
    WHERE is_sale AND gross > 0 AND fee IS NOT NULL
), fits AS (
    SELECT processor_id, currency, count(*) AS charge_count,
        count(*) * sum(gross * gross) - sum(gross) * sum(gross) AS spread,
        (count(*) * sum(gross * fee) - sum(gross) * sum(fee)) / spread AS fee_rate,
        (sum(fee) * sum(gross * gross) - sum(gross) * sum(gross * fee)) / spread AS fixed_fee_cents
    FROM billed
    GROUP BY ALL
    HAVING charge_count >= 10 AND count(DISTINCT gross) > 1
)
SELECT fits.* EXCLUDE (spread),
    count(*) FILTER (fee > 1.5 * (fixed_fee_cents + fee_rate * gross) + 1) AS overcharged_count
FROM fits
JOIN billed USING (processor_id, currency)
GROUP BY ALL
