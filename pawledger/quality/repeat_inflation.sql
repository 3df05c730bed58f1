WITH identified AS (
    SELECT *, CASE WHEN desertionno <> '' THEN 'key ' || desertionno ELSE 'row ' || row_number() OVER () END AS animal
    FROM ({{cases}})
)
SELECT
    orgnm,
    count(*) AS total_cases,
    count(DISTINCT animal) AS distinct_cases,
    100 * avg(is_adopted) AS adoption_rate,
    100 * count(DISTINCT animal) FILTER (is_adopted = 1) / count(DISTINCT animal) AS distinct_adoption_rate
FROM identified
GROUP BY orgnm
