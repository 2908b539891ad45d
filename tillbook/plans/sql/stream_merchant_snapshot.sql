SELECT * FROM merchant_snapshot
