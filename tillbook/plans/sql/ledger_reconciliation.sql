SELECT *, abs(source_settled_usd - ledger_settled_usd)::DECIMAL(28, 2) AS diff_usd, (diff_usd <= 0.01) IS TRUE AS passed
FROM (
    SELECT (SELECT round(sum(usd), 2) FROM valued_legs)::DECIMAL(28, 2) AS source_settled_usd,
        (SELECT round(sum(settled_usd), 2) FROM entries)::DECIMAL(28, 2) AS ledger_settled_usd
)
