"""Incremental refresh of the stored ledger and revenue mart, and restatement reporting."""
