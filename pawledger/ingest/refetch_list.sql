WITH pages AS ({{parsed_pages}}),
years AS (
    SELECT
        run_id,
        request_year,
        coalesce(
            max(ceil(try_cast(json_extract_string(content, '$.response.body.totalCount') AS BIGINT) / num_rows)) FILTER (
                WHERE num_rows > 0 AND json_type(content, '$.response.body.totalCount') IN ('BIGINT', 'UBIGINT')
            ),
            1
        )::BIGINT AS expected_pages
    FROM pages
    GROUP BY run_id, request_year
),
expected AS (SELECT *, unnest(generate_series(1, expected_pages))::INT AS page_no FROM years)
SELECT run_id, request_year, page_no, count(page_id) AS attempts, max(page_id) AS last_page_id, expected_pages
FROM expected LEFT JOIN pages USING (run_id, request_year, page_no)
GROUP BY run_id, request_year, page_no, expected_pages
HAVING coalesce(max(record_count), 0) = 0
