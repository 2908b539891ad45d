SELECT period_month, coalesce(COLUMNS(* EXCLUDE (period_month)), 0)::DECIMAL(28, 8)
FROM (
    SELECT period_month,
        sum(gross_usd) FILTER (is_sale) AS gmv,
        sum(gross_usd) FILTER (is_sale AND fee_usd IS NULL) AS fee_unknown_usd,
        sum(fee_usd) FILTER (is_sale) AS fees_usd,
        sum(net_usd) FILTER (is_sale AND revenue_category = 'pending_dispute_hold') AS held_usd,
        sum(net_usd) FILTER (is_sale AND revenue_category = 'bad_debt_writeoff') AS written_off_usd,
        sum(net_usd) FILTER (is_sale AND revenue_category = 'unrecognized') AS unrecognized_usd,
        sum(net_usd) FILTER (NOT is_sale AND revenue_category = 'gross_revenue') AS outside_gmv_usd,
        sum(net_usd) FILTER (revenue_category = 'gross_revenue') AS gross_revenue_usd
    FROM entries
    GROUP BY ALL
)
