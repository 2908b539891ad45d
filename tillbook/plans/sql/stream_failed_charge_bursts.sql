WITH attempts AS (
    SELECT *,
        created_at >= lag(created_at) OVER (PARTITION BY merchant_id ORDER BY created_at) + INTERVAL 300 SECOND
            AS after_gap
    FROM first_transactions
    WHERE transaction_type = 'charge' AND status = 'failed' AND merchant_id IS NOT NULL
        AND loaded_at <= created_at + INTERVAL 168 HOUR
)
SELECT merchant_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS attempt_count,
    count(DISTINCT processor_id) AS processor_count
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY merchant_id ORDER BY created_at) AS burst_no FROM attempts
)
GROUP BY merchant_id, burst_no
HAVING attempt_count >= 5
