SELECT * FROM (
    SELECT 'stg_transactions' AS model, 'merchant_id' AS subject, transaction_id AS row_key,
        merchant_id AS missing_value
    FROM stg_transactions ANTI JOIN raw_merchants USING (merchant_id)
    UNION ALL
    SELECT 'stg_transactions', 'processor_id', transaction_id, processor_id
    FROM stg_transactions ANTI JOIN raw_processors USING (processor_id)
    UNION ALL
    SELECT 'stg_settlements', 'transaction_id', settlement_id, transaction_id
    FROM valued_legs ANTI JOIN stg_transactions USING (transaction_id)
    UNION ALL
    SELECT 'stg_disputes', 'transaction_id', dispute_id, transaction_id
    FROM current_disputes ANTI JOIN stg_transactions USING (transaction_id)
    UNION ALL
    SELECT DISTINCT 'mart_revenue_monthly', 'merchant_id', merchant_id || strftime(period_month, '|%Y-%m'), merchant_id
    FROM booked ANTI JOIN raw_merchants USING (merchant_id)
)
WHERE missing_value IS NOT NULL
