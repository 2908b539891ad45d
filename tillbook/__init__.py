"""Tillbook: Spark pipelines that turn payment feeds into an auditable ledger, finance marts and named metrics."""
