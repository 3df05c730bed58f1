-- Rounding half up is done in whole numbers, where it is exact.
SELECT
    CASE
        WHEN regexp_matches(specialmark, '사나움|입질|경계|짖음') THEN 'Behavioral_Issue'
        WHEN regexp_matches(specialmark, '피부병|골절|외상|질병') THEN 'Medical_Issue'
        WHEN regexp_matches(specialmark, '온순|애교|친화|사람좋아') THEN 'Socialized'
        ELSE 'Normal_Status'
    END AS detailed_trait,
    count(*) AS total_cases,
    printf('%.1f', (20 * sum(stay_days) + count(*)) // (2 * count(*)) / 10) AS avg_stay_days,
    printf('%.2f', (20000 * sum(is_adopted) + count(*)) // (2 * count(*)) / 100) AS adoption_rate,
    printf('%.2f', (20000 * sum(is_euthanised) + count(*)) // (2 * count(*)) / 100) AS euthanasia_probability
FROM ({{cases}})
GROUP BY detailed_trait
ORDER BY avg(stay_days), detailed_trait
