WITH cases AS ({{cases}})
SELECT orgnm, substring(happendt, 5, 2) AS happenmonth, count(*) AS case_count
FROM cases
WHERE orgnm IN (SELECT orgnm FROM cases GROUP BY orgnm ORDER BY count(*) DESC, orgnm NULLS FIRST LIMIT 15)
GROUP BY ALL
ORDER BY orgnm, happenmonth NULLS FIRST
