SELECT 'finance_admin' AS reader_role, merchant_id, extracted_at, merchant_name, merchant_email, category, status
FROM numbered_extracts
UNION ALL
SELECT 'bi_reader', merchant_id, extracted_at,
    left(merchant_name, if(contains(merchant_name, '@'), 2, 1)) || '*****'
        || regexp_extract(merchant_name, '(?s)@.*'),
    left(merchant_email, if(contains(merchant_email, '@'), 2, 1)) || '*****'
        || regexp_extract(merchant_email, '(?s)@.*'),
    category, status
FROM numbered_extracts
