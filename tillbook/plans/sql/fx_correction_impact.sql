WITH first_rates AS (
    SELECT * FROM raw_fx_rates QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY loaded_at) = 1
), first_paid AS (
    SELECT transaction_id, sum(settled_amount_cents::DECIMAL(20, 0) * 0.01 * coalesce(usd_rate, 1)) AS usd
    FROM valued_legs
    LEFT JOIN first_rates ON currency = settlement_currency AND rate_date = settled_at::DATE
    GROUP BY ALL
)
SELECT transaction_id, period_month,
    (net_amount_cents::DECIMAL(20, 0) * 0.01 * coalesce(usd_rate, 1))::DECIMAL(28, 8) AS old_amount_usd,
    net_usd AS new_amount_usd,
    first_paid.usd::DECIMAL(28, 8) AS old_settled_usd,
    settled_usd AS new_settled_usd,
    if(settled_usd IS NULL, 0, fx_result - round(old_settled_usd - old_amount_usd, 2))::DECIMAL(28, 2)
        AS fx_gain_loss_change
FROM entries t
LEFT JOIN first_rates r ON r.currency = t.currency AND r.rate_date = t.created_on
LEFT JOIN first_paid USING (transaction_id)
WHERE old_amount_usd IS DISTINCT FROM new_amount_usd OR old_settled_usd IS DISTINCT FROM new_settled_usd
