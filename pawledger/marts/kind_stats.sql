-- Rounding half up is done in whole numbers, where it is exact.
WITH aged AS (
    SELECT
        * EXCLUDE (age_group),
        coalesce(found_year::BIGINT - CASE WHEN age IS NULL THEN 0 ELSE birth_year END, 0) AS years_old
    FROM ({{cases}})
)
SELECT
    upkindnm,
    CASE WHEN kindnm LIKE '%믹스%' THEN 'Mixed' ELSE 'Purebred' END AS is_mixed,
    CASE WHEN years_old <= 2 THEN 'Baby(0-2)' WHEN years_old <= 7 THEN 'Adult(3-7)' ELSE 'Senior(8+)' END AS age_group,
    count(*) AS total_cases,
    round(avg(try_cast(kg AS FLOAT))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE::VARCHAR AS avg_weight,
    printf('%.1f', (20 * sum(stay_days) + count(*)) // (2 * count(*)) / 10) AS avg_stay_days,
    printf('%.2f', (20000 * sum(is_adopted) + count(*)) // (2 * count(*)) / 100) AS adoption_rate,
    printf('%.2f', (20000 * sum(is_euthanised) + count(*)) // (2 * count(*)) / 100) AS euthanasia_rate,
    printf('%.2f', (20000 * sum(has_died) + count(*)) // (2 * count(*)) / 100) AS natural_death_rate
FROM aged
GROUP BY ALL
ORDER BY upkindnm NULLS FIRST, is_mixed, age_group
