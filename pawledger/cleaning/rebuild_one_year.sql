WITH stored AS (
    SELECT happenyear, happenmonth, processstate, true AS is_before, happenyear IS DISTINCT FROM 2025 AS is_after
    FROM ({{clean_notices}})
    UNION ALL
    SELECT happenyear, happenmonth, processstate, false, true
    FROM ({{preprocess_csv_files}})
    WHERE happenyear = 2025
)
SELECT
    happenyear,
    happenmonth,
    count(*) FILTER (WHERE is_before) AS rows_before,
    count(*) FILTER (WHERE is_after) AS rows_after,
    count(*) FILTER (WHERE is_after AND processstate LIKE '%입양%') AS adopted_after
FROM stored
GROUP BY happenyear, happenmonth
