SELECT run3.*,
    CASE WHEN run3 IS DISTINCT FROM run2 THEN 3 WHEN run2 IS DISTINCT FROM run1 THEN 2 ELSE 1 END AS last_changed_run
FROM fct_ledger_entries run3
LEFT JOIN fct_ledger_entries_before_2026_12_31 run2 ON run2.transaction_id = run3.transaction_id
LEFT JOIN fct_ledger_entries_before_2026_10_01 run1 ON run1.transaction_id = run3.transaction_id
