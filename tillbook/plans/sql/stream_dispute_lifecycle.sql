WITH changes AS (
    SELECT * FROM raw_disputes
    WINDOW w AS (PARTITION BY dispute_id ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT dispute_id, row_number() OVER w::INT AS change_no, transaction_id, lag(status) OVER w AS previous_status, status,
    loaded_at AS changed_at, (loaded_at::DATE - lag(loaded_at::DATE) OVER w)::INT AS days_in_previous,
    (previous_status IN ('won', 'lost')) IS TRUE AS is_reversal
FROM changes
WINDOW w AS (PARTITION BY dispute_id ORDER BY loaded_at)
