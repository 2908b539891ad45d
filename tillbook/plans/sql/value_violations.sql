WITH codes (model, subject, row_key, bad_text) AS (
    SELECT 'stg_merchants', 'status', merchant_id, status
    FROM raw_merchants WHERE status NOT IN ('active', 'suspended', 'churned')
    UNION ALL
    SELECT 'stg_transactions', 'transaction_type', transaction_id, transaction_type
    FROM stg_transactions WHERE transaction_type NOT IN ('charge', 'refund')
    UNION ALL
    SELECT 'stg_transactions', 'status', transaction_id, status
    FROM stg_transactions WHERE status NOT IN ('captured', 'refunded', 'disputed', 'failed')
    UNION ALL
    SELECT 'stg_disputes', 'status', dispute_id, status
    FROM current_disputes WHERE status NOT IN ('open', 'won', 'lost')
    UNION ALL
    SELECT 'fct_ledger_entries', 'revenue_category', transaction_id, revenue_category
    FROM entries
    WHERE revenue_category NOT IN
        ('gross_revenue', 'revenue_reversal', 'bad_debt_writeoff', 'pending_dispute_hold', 'unrecognized')
), mart AS (
    SELECT *, coalesce(merchant_id, '') || strftime(period_month, '|%Y-%m') AS row_key FROM mart_revenue_monthly
), figures (model, subject, row_key, bad_number) AS (
    SELECT 'fct_ledger_entries', 'bad_debt_writeoff_usd', transaction_id, bad_debt FROM entries WHERE bad_debt < 0
    UNION ALL
    SELECT 'mart_revenue_monthly', 'gmv', row_key, gmv FROM mart WHERE gmv < 0
    UNION ALL
    SELECT 'mart_revenue_monthly', 'take_rate', row_key, take_rate FROM mart WHERE take_rate NOT BETWEEN 0 AND 1
)
SELECT model, subject, 'accepted_values' AS kind, row_key, bad_text, NULL::DECIMAL(28, 8) AS bad_number FROM codes
UNION ALL
SELECT model, subject, 'accepted_range', row_key, NULL, bad_number::DECIMAL(28, 8) FROM figures
