-- Current transactions of listed processors, in USD.
SELECT t.*, p.processor_name, p.payout_delay_days, r.usd_rate AS quoted_rate,
    t.created_at::DATE AS created_on,
    date_trunc('month', t.created_at)::DATE AS period_month,
    (t.transaction_type = 'charge' AND t.status <> 'failed') IS TRUE AS is_sale,
    coalesce(r.usd_rate, 1) AS rate,
    (t.gross_amount_cents::DECIMAL(20, 0) * 0.01 * rate)::DECIMAL(28, 8) AS gross_usd,
    (t.fee_amount_cents::DECIMAL(20, 0) * 0.01 * rate)::DECIMAL(28, 8) AS fee_usd,
    (gross_usd - fee_usd)::DECIMAL(28, 8) AS net_usd
FROM stg_transactions t
JOIN raw_processors p USING (processor_id)
LEFT JOIN current_rates r ON r.currency = t.currency AND r.rate_date = t.created_at::DATE
