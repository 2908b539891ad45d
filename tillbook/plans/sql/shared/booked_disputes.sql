-- Current disputes on booked transactions.
SELECT d.*, t.merchant_id, t.processor_id, t.gross_usd, t.settlement_status, t.settled_usd, t.first_settled_at,
    (d.amount_cents::DECIMAL(20, 0) * 0.01)::DECIMAL(28, 2) AS amount,
    (amount * t.rate)::DECIMAL(28, 8) AS usd
FROM current_disputes d
JOIN entries t USING (transaction_id)
