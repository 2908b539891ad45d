SELECT transaction_id, t.merchant_id, created_at AS transaction_at, version_no, v.status AS merchant_status,
    v.category AS merchant_category
FROM booked t
LEFT JOIN merchant_snapshot v
    ON v.merchant_id = t.merchant_id AND valid_from <= created_at AND coalesce(valid_to, 'infinity') > created_at
