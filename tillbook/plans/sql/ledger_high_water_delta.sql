WITH earlier AS (
    SELECT * FROM fct_ledger_entries_before_2026_12_01
), marks AS (
    SELECT coalesce(max(coalesce(settled_at, transaction_at)), TIMESTAMP '1900-01-01') AS activity,
        coalesce(max(dispute_resolved_at), TIMESTAMP '1900-01-01') AS decision
    FROM earlier
), flagged AS (
    SELECT entry.transaction_id, entry.revenue_category,
        coalesce(entry.settled_at, entry.transaction_at) > (SELECT activity FROM marks) AS by_activity,
        EXISTS (
            SELECT 1 FROM current_disputes d
            WHERE d.transaction_id = entry.transaction_id
                AND coalesce(d.resolved_at, d.opened_at) > (SELECT decision FROM marks)
        ) AS by_dispute,
        entry IS DISTINCT FROM earlier AS changed
    FROM fct_ledger_entries entry
    LEFT JOIN earlier ON earlier.transaction_id = entry.transaction_id
)
SELECT *, changed AND NOT by_activity AND NOT by_dispute AS missed
FROM flagged
WHERE by_activity OR by_dispute OR changed
