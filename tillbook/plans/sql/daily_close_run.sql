WITH totals (table_name, row_count, control_total) AS (
    SELECT 'fct_transactions', count(*), coalesce(sum(gross_amount_usd), 0) FROM fct_transactions
    UNION ALL SELECT 'fct_disputes', count(*), coalesce(sum(dispute_amount), 0)::DECIMAL(28, 8) FROM fct_disputes
    UNION ALL SELECT 'fct_ledger_entries', count(*), coalesce(sum(settled_amount_usd), 0) FROM fct_ledger_entries
    UNION ALL SELECT 'mart_revenue_monthly', count(*), coalesce(sum(net_revenue_usd), 0) FROM mart_revenue_monthly
    UNION ALL
    SELECT 'mart_merchant_metrics', count(*), coalesce(sum(lifetime_net_revenue_usd), 0) FROM mart_merchant_metrics
    UNION ALL SELECT 'merchant_snapshot', count(*), NULL FROM merchant_snapshot
    UNION ALL SELECT 'dim_merchant', count(*), NULL FROM raw_merchants
    UNION ALL SELECT 'dim_processor', count(*), NULL FROM raw_processors
    UNION ALL SELECT 'dim_date', DATE '2026-12-31' - DATE '2026-01-01', NULL
    UNION ALL SELECT 'data_test_suite', count(*), NULL FROM data_test_suite
)
SELECT table_name, row_count, control_total::DECIMAL(28, 8) AS control_total FROM totals
