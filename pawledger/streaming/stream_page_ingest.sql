SELECT * EXCLUDE (run_id, request_year, page_no, record_no)
FROM ({{ingest_pages}})
WHERE desertionno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY desertionno ORDER BY page_id, record_no) = 1
