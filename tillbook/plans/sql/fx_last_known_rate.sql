SELECT transaction_id, t.currency, rate_date, usd_rate,
    (gross_amount_cents * 0.01)::DECIMAL(28, 2) AS gross_at_default_usd,
    (gross_at_default_usd * usd_rate)::DECIMAL(28, 8) AS gross_at_last_rate_usd,
    (gross_at_default_usd - gross_at_last_rate_usd)::DECIMAL(28, 8) AS misstatement_usd
FROM booked t
ASOF LEFT JOIN (SELECT * FROM current_rates WHERE usd_rate IS NOT NULL) r
    ON r.currency = t.currency AND t.created_on > r.rate_date
WHERE t.currency <> 'USD' AND t.quoted_rate IS NULL
