WITH observed AS (
    SELECT period_month, unnest(generate_series(0, date_diff('month', period_month, DATE '2026-12-01'))) AS age
    FROM (SELECT DISTINCT period_month FROM entries)
), losses AS (
    SELECT period_month, bad_debt,
        date_diff('month', period_month, date_trunc('month', coalesce(dispute_resolved_at, dispute_opened_at))) AS age
    FROM entries
    WHERE revenue_category = 'bad_debt_writeoff'
), triangle AS (
    SELECT o.period_month, o.age, coalesce(sum(bad_debt), 0) AS lost
    FROM observed o
    LEFT JOIN losses l ON l.period_month = o.period_month AND l.age <= o.age
    GROUP BY ALL
), factors AS (
    SELECT a.age, coalesce(sum(b.lost) / nullif(sum(a.lost), 0)::DOUBLE, 1) AS factor
    FROM triangle a
    JOIN triangle b ON b.period_month = a.period_month AND b.age = a.age + 1
    GROUP BY ALL
)
SELECT period_month AS transaction_month, lost::DECIMAL(28, 8) AS written_off_usd,
    (SELECT coalesce(product(factor), 1) FROM factors WHERE factors.age >= latest.age) AS development_factor,
    lost * (SELECT coalesce(product(factor), 1) FROM factors WHERE factors.age >= latest.age) AS ultimate_usd
FROM (SELECT * FROM triangle QUALIFY age = max(age) OVER (PARTITION BY period_month)) latest
