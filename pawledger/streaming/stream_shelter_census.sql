SELECT
    careregno,
    count(*) FILTER (WHERE NOT is_closed) AS in_care,
    count(*) FILTER (WHERE is_closed) AS closed_cases,
    CASE WHEN capacity > 0 THEN capacity - in_care END AS free_places
FROM ({{notice_versions}}) LEFT JOIN shelters USING (careregno)
WHERE is_latest
GROUP BY careregno, capacity
