SELECT run2.*, if(run2 IS DISTINCT FROM run1, t.gross_usd, NULL) AS gross_amount_usd
FROM fct_ledger_entries run2
JOIN booked t ON t.transaction_id = run2.transaction_id
LEFT JOIN fct_ledger_entries_before_2026_12_01 run1 ON run1.transaction_id = run2.transaction_id
