WITH aged AS (
    SELECT
        * EXCLUDE (age_group),
        coalesce(found_year::BIGINT - CASE WHEN age IS NULL THEN 0 ELSE birth_year END, 0) AS published_age
    FROM ({{cases}})
)
SELECT
    CASE WHEN published_age <= 2 THEN 'Baby(0-2)' WHEN published_age <= 7 THEN 'Adult(3-7)' ELSE 'Senior(8+)' END
        AS age_group,
    CASE
        WHEN age IS NULL THEN 'missing'
        WHEN birth_year IS NULL THEN 'unreadable'
        WHEN found_year IS NULL THEN 'no_year'
        WHEN birth_year > found_year THEN 'unborn'
        ELSE 'stated'
    END AS age_source,
    count(*) AS total_cases,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY age_group) AS band_share,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM aged
GROUP BY age_group, age_source
