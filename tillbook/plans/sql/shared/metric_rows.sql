-- What each transaction and each dispute adds to the metrics, on its own day.
SELECT facts.*, m.category, m.country, m.status AS merchant_status
FROM (
    SELECT merchant_id, created_on AS day, bad_debt, fx_result,
        if(is_sale, gross_usd, NULL) AS sold,
        if(is_sale, fee_usd, NULL) AS cost,
        if(transaction_type = 'refund', gross_usd, NULL) AS refunded,
        if(transaction_type = 'charge', 1, NULL) AS charges,
        1 AS transactions
    FROM entries
    UNION ALL BY NAME
    SELECT merchant_id, opened_at::DATE AS day, 1 AS disputes FROM booked_disputes
) facts
LEFT JOIN raw_merchants m USING (merchant_id)
