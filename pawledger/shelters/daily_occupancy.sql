-- The distinct animals under notice in each shelter on each day that has any.
SELECT careregno, day, count(DISTINCT desertionno) AS occupancy
FROM (
    SELECT careregno, desertionno, start_date + unnest(generate_series(0, stay_days))::INT AS day
    FROM ({{cases}})
    WHERE careregno IS NOT NULL AND desertionno IS NOT NULL
)
GROUP BY careregno, day
