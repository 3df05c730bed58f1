-- The distinct versions in the feed, parsed like notices and numbered from either end.
WITH notices AS (
    SELECT DISTINCT * FROM notice_updates WHERE desertionno IS NOT NULL AND changed_at IS NOT NULL
)
SELECT
    *,
    make_timestamp(epoch_us(changed_at))::DATE AS changed_on,
    make_timestamp(epoch_us(received_at))::DATE AS received_on,
    row_number() OVER (PARTITION BY desertionno ORDER BY changed_at, update_id) AS version_no,
    row_number() OVER (PARTITION BY desertionno ORDER BY changed_at DESC, update_id DESC) = 1 AS is_latest
FROM ({{parsed_notices}})
