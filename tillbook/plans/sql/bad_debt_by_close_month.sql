SELECT lag_days,
    date_trunc('month', coalesce(dispute_resolved_at, dispute_opened_at)::DATE + lag_days)::DATE AS close_month,
    period_month AS transaction_month, count(*) AS writeoff_count,
    coalesce(sum(bad_debt), 0)::DECIMAL(28, 8) AS bad_debt_writeoff_usd
FROM (SELECT *, unnest([0, 15]) AS lag_days FROM entries WHERE revenue_category = 'bad_debt_writeoff')
GROUP BY ALL
