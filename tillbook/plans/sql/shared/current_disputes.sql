SELECT * FROM raw_disputes
QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY loaded_at DESC) = 1
