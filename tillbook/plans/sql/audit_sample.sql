SELECT period_month, revenue_category,
    row_number() OVER (stratum ORDER BY sha256('audit:' || transaction_id))::INT AS draw_no,
    transaction_id, count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 25) AS weight
FROM entries
WINDOW stratum AS (PARTITION BY period_month, revenue_category)
QUALIFY draw_no <= 25
