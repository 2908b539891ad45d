WITH judged AS (
    SELECT file_name, line_no, fault IS NULL AS accepted,
        CASE feed
            WHEN 'transactions' THEN record['gross_amount_cents']
            WHEN 'settlements' THEN record['settled_amount_cents']
            WHEN 'disputes' THEN record['amount_cents']
        END AS cents
    FROM judged_lines
)
SELECT file_name, feed,
    count(accepted) AS data_lines,
    count(*) FILTER (accepted) AS accepted_lines,
    count(*) FILTER (NOT accepted) AS refused_lines,
    coalesce(sum(if(accepted, cents, NULL)::BIGINT), 0)::BIGINT AS accepted_cents
FROM landing_lines
LEFT JOIN judged USING (file_name, line_no)
GROUP BY ALL
