WITH marked AS (
    SELECT DISTINCT desertionno, changed_at, update_id, careregno, coalesce(processstate LIKE '종료%', false) AS is_closed
    FROM notice_updates
    WHERE desertionno IS NOT NULL AND changed_at IS NOT NULL
),
changes AS (
    FROM marked
    WINDOW notice AS (PARTITION BY desertionno ORDER BY changed_at, update_id)
    QUALIFY lag(is_closed) OVER notice IS DISTINCT FROM is_closed OR lag(careregno) OVER notice IS DISTINCT FROM careregno
),
stays AS (
    SELECT
        careregno,
        epoch_us(changed_at) AS began,
        epoch_us(coalesce(lead(changed_at) OVER notice, (SELECT max(changed_at) FROM marked))) AS ended,
        lead(is_closed) OVER notice AS was_closed
    FROM changes
    WINDOW notice AS (PARTITION BY desertionno ORDER BY changed_at, update_id)
    QUALIFY NOT is_closed
),
months AS (
    SELECT *, epoch_us(month) AS opens, epoch_us(month + INTERVAL 1 MONTH) AS closes
    FROM stays, unnest(generate_series(date_trunc('month', make_timestamp(began))::TIMESTAMP, make_timestamp(ended),
                                       INTERVAL 1 MONTH)) AS each_month(month)
)
SELECT
    careregno,
    month::DATE AS month_start,
    count(*) FILTER (began < opens) AS carried_in,
    count(*) FILTER (began >= opens) AS arrivals,
    count(*) FILTER (ended < closes AND was_closed) AS closings,
    count(*) FILTER (ended < closes AND NOT was_closed) AS transfers_out,
    count(*) FILTER (ended >= closes OR was_closed IS NULL) AS carried_out,
    sum(least(ended, closes) - greatest(began, opens)) / 86400e6 AS care_days
FROM months
GROUP BY ALL
