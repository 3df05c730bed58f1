SELECT careregno, min(day) AS first_day, max(day) AS last_day, occupancy
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY careregno, occupancy ORDER BY day))::INT AS island
    FROM ({{daily_occupancy}})
)
GROUP BY careregno, occupancy, island
