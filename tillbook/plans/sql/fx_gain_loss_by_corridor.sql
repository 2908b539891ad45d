SELECT period_month, currency AS txn_currency, settlement_currency, count(*) AS entry_count,
    sum(net_usd)::DECIMAL(28, 8) AS net_amount_usd,
    sum(greatest(fx_result, 0))::DECIMAL(28, 2) AS fx_gain_usd,
    sum(least(fx_result, 0))::DECIMAL(28, 2) AS fx_loss_usd,
    sum(fx_result)::DECIMAL(28, 2) AS fx_gain_loss_usd
FROM entries
WHERE settlement_id IS NOT NULL AND fee_usd IS NOT NULL
GROUP BY ALL
