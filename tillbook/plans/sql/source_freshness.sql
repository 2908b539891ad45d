WITH loads (source_table, id, happened_on, loaded_at) AS (
    SELECT 'raw_transactions', transaction_id, created_at::DATE, loaded_at FROM raw_transactions
    UNION ALL SELECT 'raw_settlements', settlement_id, settled_at::DATE, loaded_at FROM raw_settlements
    UNION ALL SELECT 'raw_disputes', dispute_id, opened_at::DATE, loaded_at FROM raw_disputes
    UNION ALL SELECT 'raw_fx_rates', currency || rate_date, rate_date, loaded_at FROM raw_fx_rates
), per_load AS (
    SELECT source_table, loaded_at, count(*) FILTER (is_first) AS firsts,
        count(*) FILTER (is_first AND loaded_at::DATE - happened_on > 3) AS lates
    FROM (SELECT *, row_number() OVER (PARTITION BY source_table, id ORDER BY loaded_at) = 1 AS is_first FROM loads)
    GROUP BY ALL
), checks AS (
    SELECT unnest(['raw_transactions', 'raw_settlements', 'raw_disputes', 'raw_fx_rates']) AS source_table, check_at
    FROM generate_series(TIMESTAMP '2026-01-02 05:00:00', TIMESTAMP '2027-01-01 05:00:00', INTERVAL 1 DAY)
        AS t (check_at)
)
SELECT c.source_table, check_at, max(loaded_at) AS last_loaded_at,
    (last_loaded_at >= check_at - INTERVAL 24 HOUR) IS NOT TRUE AS is_stale,
    coalesce(sum(firsts) FILTER (loaded_at > check_at - INTERVAL 24 HOUR), 0)::BIGINT AS new_keys,
    coalesce(sum(lates) FILTER (loaded_at > check_at - INTERVAL 24 HOUR), 0)::BIGINT AS late_keys
FROM checks c
LEFT JOIN per_load l ON l.source_table = c.source_table AND l.loaded_at <= c.check_at
GROUP BY 1, 2
