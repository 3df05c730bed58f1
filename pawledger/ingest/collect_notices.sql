WITH attempts AS (
    SELECT page_id, run_id, request_year, page_no, is_good AND record_count >= num_rows AS leads_on
    FROM ({{parsed_pages}})
    WHERE page_no >= 1
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, request_year, page_no)
),
reached AS (
    SELECT page_id
    FROM attempts
    QUALIFY page_no - 1 = count(*) FILTER (WHERE leads_on) OVER (
        PARTITION BY run_id, request_year ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (page_id, run_id, request_year, page_no, record_no)
FROM ({{ingest_pages}})
WHERE page_id IN (SELECT page_id FROM reached)
QUALIFY row_number() OVER (PARTITION BY desertionno ORDER BY run_id, request_year, page_no, record_no) = 1
