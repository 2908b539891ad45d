-- Every data line with its fields by header name, and the first reason to refuse it, if any.
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM landing_lines
), named AS (
    SELECT line.*, len(line.fields) = len(header.fields) AS fits,
        map_from_entries([
            (name, nullif(line.fields[list_position(header.fields, name)], ''))
            FOR name IN list_distinct(header.fields)
        ]) AS record
    FROM split line
    LEFT JOIN (SELECT * FROM split WHERE line_no = 1) header USING (file_name)
    WHERE line.line_no <> 1
), layouts (feed, required, cents, rates, times) AS (
    VALUES
        ('transactions', ['transaction_id', 'gross_amount_cents', 'created_at'],
            ['gross_amount_cents', 'fee_amount_cents'], [], ['created_at']),
        ('settlements', ['settlement_id', 'settled_amount_cents', 'settled_at'],
            ['settled_amount_cents'], ['fx_rate_applied'], ['settled_at']),
        ('disputes', ['dispute_id', 'opened_at'], ['amount_cents'], [], ['opened_at', 'resolved_at'])
)
SELECT named.*,
    CASE
        WHEN required IS NULL THEN 'unknown_feed'
        WHEN fits IS NOT TRUE THEN 'malformed'
        WHEN list_bool_or([record[name] IS NULL FOR name IN required]) THEN 'missing_field'
        WHEN list_bool_or([NOT regexp_full_match(record[name], '-?[0-9]{1,12}') FOR name IN cents])
            OR list_bool_or([NOT regexp_full_match(record[name], '[0-9]{1,12}([.][0-9]{1,6})?') FOR name IN rates])
            THEN 'bad_number'
        WHEN list_bool_or([
            record[name] <> coalesce(strftime(try_strptime(record[name], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'), '')
                OR starts_with(record[name], '0000')
            FOR name IN times
        ]) THEN 'bad_time'
    END AS fault
FROM named
LEFT JOIN layouts USING (feed)
