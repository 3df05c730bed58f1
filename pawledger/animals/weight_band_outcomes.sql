WITH banded AS (
    SELECT
        *,
        CASE WHEN kg IS NOT NULL THEN
            1 + 10 * (rank() OVER (PARTITION BY upkindnm ORDER BY kg NULLS LAST) - 1) // count(kg) OVER (PARTITION BY upkindnm)
        END::INT AS decile
    FROM ({{cases}})
)
SELECT
    upkindnm,
    decile,
    min(kg) AS min_kg,
    max(kg) AS max_kg,
    count(*) AS total_cases,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM banded
GROUP BY upkindnm, decile
