WITH converted AS (
    SELECT processor_id, t.currency AS txn_currency, settlement_currency, fx_rate_applied,
        if(t.currency = 'USD', 1, r.usd_rate) AS from_rate,
        if(settlement_currency = 'USD', 1, l.quoted_rate) AS to_rate,
        abs(settled_amount_cents)::DECIMAL(20, 0) * 0.01 * to_rate AS volume
    FROM valued_legs l
    JOIN booked t USING (transaction_id)
    LEFT JOIN current_rates r ON r.currency = t.currency AND r.rate_date = l.settled_at::DATE
    WHERE t.currency <> settlement_currency AND fx_rate_applied > 0 AND from_rate > 0 AND to_rate > 0
)
SELECT processor_id, txn_currency, settlement_currency, count(*) AS leg_count,
    sum(volume)::DECIMAL(28, 8) AS volume_usd,
    sum(markup * volume) / nullif(sum(volume), 0) AS mean_markup,
    max(markup) AS max_markup
FROM (SELECT *, 1 - fx_rate_applied / (from_rate::DOUBLE / to_rate) AS markup FROM converted)
GROUP BY ALL
