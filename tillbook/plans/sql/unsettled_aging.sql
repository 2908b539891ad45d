SELECT processor_id,
    CASE
        WHEN overdue > 90 THEN 'over_90' WHEN overdue > 30 THEN '31_90' WHEN overdue > 7 THEN '8_30'
        WHEN overdue > 0 THEN '1_7' ELSE 'not_due'
    END AS bucket,
    on_hold, count(*) AS transaction_count,
    coalesce(sum(net_usd), 0)::DECIMAL(28, 8) AS net_amount_usd,
    min(created_at) AS oldest_created_at
FROM (
    SELECT *, DATE '2027-01-01' - created_on - coalesce(payout_delay_days, 0) AS overdue,
        (transaction_id IN (SELECT transaction_id FROM current_disputes WHERE status = 'open')) IS TRUE AS on_hold
    FROM booked
    ANTI JOIN (SELECT * FROM valued_legs WHERE settled_at < DATE '2027-01-01') USING (transaction_id)
    WHERE created_at < DATE '2027-01-01' AND status <> 'failed'
)
GROUP BY ALL
