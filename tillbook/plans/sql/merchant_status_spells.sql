WITH flagged AS (
    SELECT *,
        (status IS NOT DISTINCT FROM lag(status) OVER w AND valid_from = lag(valid_to) OVER w) IS NOT TRUE AS starts
    FROM merchant_snapshot
    WINDOW w AS (PARTITION BY merchant_id ORDER BY version_no)
), spells AS (
    SELECT merchant_id, spell_no, status,
        first(valid_from ORDER BY version_no) AS started_at,
        last(valid_to ORDER BY version_no) AS ended_at,
        count(*) AS version_count
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY merchant_id ORDER BY version_no)::INT AS spell_no FROM flagged)
    GROUP BY ALL
)
SELECT *, (ended_at::DATE - started_at::DATE)::INT AS duration_days,
    lead(status) OVER (PARTITION BY merchant_id ORDER BY spell_no) AS next_status
FROM spells
