SELECT processor_id, exposure_date, count(*) AS open_count,
    coalesce(sum(usd), 0)::DECIMAL(28, 8) AS exposure_usd,
    coalesce(sum(usd) FILTER (first_settled_at::DATE <= exposure_date), 0)::DECIMAL(28, 8) AS paid_out_usd
FROM (
    SELECT *, unnest(generate_series(opened_at::DATE, DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS exposure_date
    FROM booked_disputes
)
WHERE coalesce(exposure_date < resolved_at::DATE, status NOT IN ('won', 'lost'), true)
GROUP BY ALL
