-- Rounding half up is done in whole numbers, where it is exact.
SELECT
    orgnm,
    count(*) AS total_cases,
    printf('%.2f', (20000 * sum(is_adopted) + count(*)) // (2 * count(*)) / 100) AS adoption_rate,
    printf('%.2f', (20000 * sum(is_euthanised) + count(*)) // (2 * count(*)) / 100) AS euthanasia_rate,
    printf('%.2f', (20000 * sum(is_returned) + count(*)) // (2 * count(*)) / 100) AS return_owner_rate,
    ((200 * sum(is_euthanised) + sum(has_died)) // (2 * nullif(sum(has_died), 0)) / 100)::VARCHAR
        AS euthanasia_to_natural_ratio
FROM ({{cases}})
GROUP BY orgnm
ORDER BY total_cases DESC, orgnm NULLS FIRST
