WITH per_key (source_table, deliveries, versions, states) AS (
    SELECT 'raw_transactions', count(*), count(DISTINCT t), count(DISTINCT struct_update(t, loaded_at := 0))
    FROM raw_transactions t GROUP BY transaction_id
    UNION ALL
    SELECT 'raw_settlements', count(*), count(DISTINCT t), count(DISTINCT struct_update(t, loaded_at := 0))
    FROM raw_settlements t GROUP BY settlement_id
    UNION ALL
    SELECT 'raw_disputes', count(*), count(DISTINCT t), count(DISTINCT struct_update(t, loaded_at := 0))
    FROM raw_disputes t GROUP BY dispute_id
    UNION ALL
    SELECT 'raw_fx_rates', count(*), count(DISTINCT t), count(DISTINCT struct_update(t, loaded_at := 0))
    FROM raw_fx_rates t GROUP BY currency, rate_date
    UNION ALL
    SELECT 'raw_processors', 1, 1, 1 FROM raw_processors
    UNION ALL
    SELECT 'raw_merchants', 1, 1, 1 FROM raw_merchants
), sources (source_table) AS (
    VALUES ('raw_transactions'), ('raw_settlements'), ('raw_disputes'), ('raw_fx_rates'), ('raw_processors'),
        ('raw_merchants')
)
SELECT source_table,
    coalesce(sum(deliveries), 0)::BIGINT AS raw_rows,
    coalesce(sum(deliveries - versions), 0)::BIGINT AS repeated_rows,
    coalesce(sum(versions - 1), 0)::BIGINT AS superseded_rows,
    count(versions) AS staged_rows,
    count(*) FILTER (states > 1) AS changed_keys
FROM sources
LEFT JOIN per_key USING (source_table)
GROUP BY ALL
