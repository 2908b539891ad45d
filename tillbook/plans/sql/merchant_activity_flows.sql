WITH active AS (
    SELECT merchant_id, list(DISTINCT period_month) AS active_in
    FROM booked
    WHERE transaction_type = 'charge' AND status = 'captured' AND merchant_id IS NOT NULL
    GROUP BY ALL
), spanned AS (
    SELECT active_in, min(list_min(active_in)) OVER () AS earliest, max(list_max(active_in)) OVER () AS latest
    FROM active
), states AS (
    SELECT period_month, period_month IN active_in AS is_active, period_month = list_min(active_in) AS is_first,
        (period_month - INTERVAL 1 MONTH)::DATE IN active_in AS was_active
    FROM (SELECT *, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS period_month FROM spanned)
)
SELECT period_month,
    count(*) FILTER (is_active) AS active_merchants,
    count(*) FILTER (is_first) AS new_merchants,
    count(*) FILTER (is_active AND was_active) AS retained_merchants,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS reactivated_merchants,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_merchants
FROM states
GROUP BY ALL
