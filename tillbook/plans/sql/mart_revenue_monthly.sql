-- Ratios are rounded on whole numbers, since DuckDB divides decimals as doubles.
WITH sums AS (
    SELECT merchant_id, date_trunc('month', day)::DATE AS period_month,
        coalesce(sum(sold), 0)::DECIMAL(28, 8) AS gmv,
        coalesce(sum(refunded), 0)::DECIMAL(28, 8) AS refunds_usd,
        coalesce(sum(bad_debt), 0)::DECIMAL(28, 8) AS bad_debt_writeoff_usd,
        coalesce(sum(fx_result), 0)::DECIMAL(28, 2) AS fx_gain_loss_usd,
        coalesce(sum(cost), 0)::DECIMAL(28, 8) AS processor_cost_usd,
        count(charges) AS charge_count,
        count(disputes) AS disputed_transaction_count,
        (gmv + refunds_usd - bad_debt_writeoff_usd)::DECIMAL(28, 8) AS net_revenue_usd,
        (net_revenue_usd - processor_cost_usd)::DECIMAL(28, 8) AS gross_profit_usd
    FROM metric_rows
    GROUP BY 1, 2
    HAVING count(transactions) > 0
), whole AS (
    SELECT *, (gmv * 100000000)::HUGEINT AS volume, (processor_cost_usd * 100000000)::HUGEINT AS cost,
        (net_revenue_usd * 100000000)::HUGEINT AS revenue, (gross_profit_usd * 100000000)::HUGEINT AS profit
    FROM sums
)
SELECT * EXCLUDE (volume, cost, revenue, profit),
    if(volume > 0, sign(cost) * ((20000 * abs(cost) + volume) // (2 * volume)) * 0.0001, NULL)::DECIMAL(28, 4)
        AS take_rate,
    if(revenue > 0, sign(profit) * ((20000 * abs(profit) + revenue) // (2 * revenue)) * 0.0001, NULL)::DECIMAL(28, 4)
        AS contribution_margin_pct,
    if(charge_count > 0, (20000 * disputed_transaction_count + charge_count) // (2 * charge_count) * 0.0001, NULL)
        ::DECIMAL(28, 4) AS chargeback_rate
FROM whole
