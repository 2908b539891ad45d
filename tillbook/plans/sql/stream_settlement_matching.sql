WITH made AS (
    SELECT *, loaded_at > created_at + INTERVAL 168 HOUR AS is_late
    FROM first_transactions
    WHERE status IS DISTINCT FROM 'failed'
), paid AS (
    SELECT *, loaded_at > settled_at + INTERVAL 168 HOUR AS is_late
    FROM raw_settlements
    QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY loaded_at) = 1
), pairs AS (
    SELECT transaction_id, settlement_id, 'matched' AS outcome,
        (epoch_us(settled_at) - epoch_us(created_at)) // 1000000 AS lag_seconds
    FROM made
    JOIN paid USING (transaction_id)
    WHERE NOT made.is_late AND NOT paid.is_late AND settled_at BETWEEN created_at AND created_at + INTERVAL 14 DAY
)
SELECT * FROM pairs
UNION ALL
SELECT transaction_id, NULL, if(is_late, 'late_transaction', 'no_settlement'), NULL
FROM made ANTI JOIN pairs USING (transaction_id)
UNION ALL
SELECT transaction_id, settlement_id, if(is_late, 'late_leg', 'no_transaction'), NULL
FROM paid ANTI JOIN pairs USING (settlement_id)
