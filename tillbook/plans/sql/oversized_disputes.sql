SELECT dispute_id, transaction_id, amount AS dispute_amount, usd AS dispute_amount_usd,
    gross_usd AS transaction_gross_usd,
    amount > abs(gross_usd) + 0.01 AS fails_as_booked,
    usd > abs(gross_usd) + 0.01 AS fails_in_usd
FROM booked_disputes
WHERE fails_as_booked OR fails_in_usd
