SELECT period_month, revenue_category, count(*) AS entry_count,
    coalesce(sum(net_usd), 0)::DECIMAL(28, 8) AS transaction_amount_usd,
    coalesce(sum(settled_usd), 0)::DECIMAL(28, 8) AS settled_amount_usd,
    coalesce(sum(fx_result), 0)::DECIMAL(28, 2) AS fx_gain_loss_usd,
    coalesce(sum(bad_debt), 0)::DECIMAL(28, 8) AS bad_debt_writeoff_usd
FROM entries
GROUP BY ALL
