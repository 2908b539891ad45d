"""Models fitted on accounting data: dispute risk, churn, lifetimes, fee schedules and volume."""
