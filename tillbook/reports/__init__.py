"""Finance, treasury, risk and merchant reports built on the models.

Window functions here run on rows pre-aggregated by day or month, so partition sizes are bounded by
the date range, even when the data is skewed towards one merchant or processor.
"""
