-- Every request with its page as JSON, if it is good, the page's records and how the request ended.
WITH well_formed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(response_text) THEN response_text END::JSON AS content
    FROM api_pages
),
unwrapped AS (
    SELECT
        *,
        coalesce(json_type(content) = 'OBJECT', false) AS is_good,
        json_extract(content, '$.response.body.items.item') AS item
    FROM well_formed
),
listed AS (
    SELECT
        *,
        list_filter(
            CASE WHEN json_type(item) = 'ARRAY' THEN json_extract(item, '$[*]') ELSE [item] END,
            lambda element: json_type(element) = 'OBJECT'
        ) AS records
    FROM unwrapped
)
SELECT
    *,
    len(records) AS record_count,
    CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN NOT is_good THEN 'unparsable'
        WHEN len(records) = 0 THEN 'empty'
        WHEN len(records) < num_rows THEN 'short'
        ELSE 'full'
    END AS page_status
FROM listed
