SELECT merchant_id, date_trunc('month', signup_date)::DATE AS cohort_month FROM raw_merchants
