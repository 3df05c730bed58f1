SELECT
    careregno,
    min(day) AS first_day,
    max(day) AS last_day,
    capacity,
    max(occupancy) AS peak_occupancy,
    sum(occupancy - capacity)::BIGINT AS excess_animal_days
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY careregno ORDER BY day))::INT AS island
    FROM ({{daily_occupancy}}) JOIN shelters USING (careregno)
    WHERE capacity > 0 AND occupancy > capacity
)
GROUP BY careregno, capacity, island
