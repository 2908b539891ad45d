SELECT transaction_id,
    CASE WHEN a.transaction_id IS NULL THEN 'added' WHEN b.transaction_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    a.revenue_category AS old_category, b.revenue_category AS new_category,
    a.transaction_amount_usd AS old_amount_usd, b.transaction_amount_usd AS new_amount_usd,
    a.settled_amount_usd AS old_settled_usd, b.settled_amount_usd AS new_settled_usd
FROM (SELECT * FROM fct_ledger_entries_before_2026_10_01 WHERE transaction_at < DATE '2026-10-01') a
FULL JOIN (SELECT * FROM fct_ledger_entries WHERE transaction_at < DATE '2026-10-01') b USING (transaction_id)
WHERE (a.merchant_id, a.transaction_at, a.revenue_category, a.transaction_amount_usd, a.settled_amount_usd)
    IS DISTINCT FROM
    (b.merchant_id, b.transaction_at, b.revenue_category, b.transaction_amount_usd, b.settled_amount_usd)
