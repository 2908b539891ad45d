"""Data quality tests, reconciliations and diagnostic reports for failed checks."""
