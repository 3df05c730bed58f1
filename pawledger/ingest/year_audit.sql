WITH attempts AS (
    SELECT * FROM ({{parsed_pages}})
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, request_year, page_no)
),
years AS (
    SELECT
        run_id,
        request_year,
        sum(record_count)::BIGINT AS record_count,
        max(page_no) AS last_page,
        arg_max(record_count, page_no) AS last_page_records,
        count(*) FILTER (WHERE NOT is_good) AS failed_pages,
        greatest(max(page_no), 0) - count(*) FILTER (WHERE page_no >= 1) AS missing_pages,
        arg_max(page_status, page_no) AS end_reason
    FROM attempts
    GROUP BY run_id, request_year
)
SELECT *, failed_pages = 0 AND missing_pages = 0 AND end_reason IN ('empty', 'short') AS is_complete FROM years
