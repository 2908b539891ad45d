SELECT DISTINCT *, dense_rank() OVER (ORDER BY extracted_at)::INT AS extract_no FROM merchant_extracts
