-- Current settlement legs, each in USD at the rate of its own currency and day.
SELECT leg.*, rate.usd_rate AS quoted_rate,
    (leg.settled_amount_cents::DECIMAL(20, 0) * 0.01 * coalesce(rate.usd_rate, 1))::DECIMAL(28, 8) AS usd
FROM (
    SELECT * FROM raw_settlements
    QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY loaded_at DESC) = 1
) leg
LEFT JOIN current_rates rate ON rate.currency = leg.settlement_currency AND rate.rate_date = leg.settled_at::DATE
