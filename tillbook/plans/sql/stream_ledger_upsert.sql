SELECT * FROM fct_ledger_entries
