SELECT
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (WHERE page_status = 'timeout') AS timeouts,
    count(*) FILTER (WHERE page_status = 'http_error') AS http_errors,
    count(*) FILTER (WHERE page_status = 'unparsable') AS unparsable,
    sum(record_count)::BIGINT AS record_count,
    100 * avg((NOT is_good)::INT) AS failure_rate
FROM ({{parsed_pages}})
GROUP BY hour_start
