SELECT * FROM raw_fx_rates
QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY loaded_at DESC) = 1
