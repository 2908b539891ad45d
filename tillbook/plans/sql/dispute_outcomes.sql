SELECT translate(trim(split_part(reason, ':', 1), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS reason_code,
    processor_id, count(*) AS dispute_count,
    count(*) FILTER (status = 'won') AS won_count,
    count(*) FILTER (status = 'lost') AS lost_count,
    count(*) FILTER (status = 'open') AS open_count,
    won_count / nullif(won_count + lost_count, 0) AS win_rate,
    median(resolved_at::DATE - opened_at::DATE) FILTER (status IN ('won', 'lost')) AS median_days_to_resolve
FROM booked_disputes
GROUP BY 1, 2
