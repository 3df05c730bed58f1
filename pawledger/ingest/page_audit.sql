SELECT
    page_id,
    run_id,
    request_year,
    page_no,
    page_status,
    record_count,
    sum(record_count) OVER (PARTITION BY run_id ORDER BY request_year, page_no, page_id)::BIGINT AS running_total
FROM ({{parsed_pages}})
