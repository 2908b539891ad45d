WITH RECURSIVE records AS (
    SELECT merchant_id, status,
        translate(trim(merchant_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT * FROM raw_merchants UNION ALL BY NAME SELECT * FROM merchant_extracts)
), spokes AS (
    SELECT DISTINCT merchant_id, min(merchant_id) OVER (PARTITION BY address) AS hub
    FROM records
    WHERE contains(address, '@') AND address <> 'nobody@unset.example'
), links (one, other) AS (
    SELECT merchant_id, hub FROM spokes UNION SELECT hub, merchant_id FROM spokes
), reached (merchant_id, origin) AS (
    SELECT merchant_id, merchant_id FROM records
    UNION
    SELECT other, origin FROM reached JOIN links ON one = merchant_id WHERE other > origin
), members AS (
    SELECT merchant_id, min(origin) AS group_id,
        merchant_id IN (SELECT merchant_id FROM records WHERE status = 'suspended') AS was_suspended
    FROM reached
    GROUP BY 1
)
SELECT merchant_id, group_id, count(*) OVER w AS group_size, count(*) FILTER (was_suspended) OVER w AS suspended_members
FROM members
WINDOW w AS (PARTITION BY group_id)
