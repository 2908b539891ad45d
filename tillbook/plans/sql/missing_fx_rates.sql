WITH gaps AS (
    SELECT * FROM (
        SELECT currency, created_at::DATE AS rate_date, gross_amount_cents AS gross FROM stg_transactions
        UNION ALL BY NAME
        SELECT settlement_currency AS currency, settled_at::DATE AS rate_date, settled_amount_cents AS settled
        FROM valued_legs
    )
    ANTI JOIN (SELECT * FROM current_rates WHERE usd_rate IS NOT NULL) USING (currency, rate_date)
    WHERE currency IS DISTINCT FROM 'USD'
)
SELECT currency, rate_date, count(gross) AS transaction_count, count(settled) AS leg_count,
    coalesce(sum(abs(gross)), 0)::BIGINT AS gross_cents,
    coalesce(sum(abs(settled)), 0)::BIGINT AS settled_cents,
    (currency IN (SELECT currency FROM current_rates WHERE usd_rate IS NOT NULL)) IS TRUE AS currency_has_rates
FROM gaps
GROUP BY 1, 2
