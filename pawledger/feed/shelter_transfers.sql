WITH arrivals AS (
    SELECT * FROM ({{notice_versions}})
    WHERE careregno <> ''
    QUALIFY careregno IS DISTINCT FROM lag(careregno) OVER (PARTITION BY desertionno ORDER BY version_no)
),
moves AS (
    SELECT
        desertionno,
        careregno AS from_shelter,
        lead(careregno) OVER in_order AS to_shelter,
        (epoch_us(lead(changed_at) OVER in_order) - epoch_us(changed_at)) / 86400e6 AS duration
    FROM arrivals
    WINDOW in_order AS (PARTITION BY desertionno ORDER BY version_no)
)
SELECT
    from_shelter,
    to_shelter,
    count(*) AS transfers,
    count(DISTINCT desertionno) AS notice_count,
    avg(duration) AS avg_days
FROM moves
WHERE to_shelter IS NOT NULL
GROUP BY from_shelter, to_shelter
