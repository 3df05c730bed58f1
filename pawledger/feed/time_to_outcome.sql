WITH closings AS (
    SELECT *, (changed_on - start_date)::INT AS wait
    FROM ({{notice_versions}})
    WHERE is_closed
    QUALIFY version_no = min(version_no) OVER (PARTITION BY desertionno)
)
SELECT
    upkindnm,
    outcome,
    count(*) AS total_cases,
    avg(wait) AS avg_wait_days,
    avg(stay_days) AS avg_notice_days,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_wait_days,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_wait_days
FROM closings
WHERE stay_days >= 0 AND wait >= 0
GROUP BY upkindnm, outcome
