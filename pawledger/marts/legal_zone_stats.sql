-- Rounding half up is done in whole numbers, where it is exact.
SELECT
    CASE
        WHEN stay_days <= 10 THEN '01_Within_Legal_Period(0-10d)'
        WHEN stay_days <= 20 THEN '02_Critical_Zone(11-20d)'
        ELSE '03_Long_Term_Overdue(>20d)'
    END AS legal_period_zone,
    count(*) AS zone_total_cases,
    printf('%.2f', (20000 * sum(is_adopted) + count(*)) // (2 * count(*)) / 100) AS zone_adoption_rate,
    printf('%.2f', (20000 * sum(is_euthanised) + count(*)) // (2 * count(*)) / 100) AS zone_euthanasia_rate
FROM ({{cases}})
GROUP BY legal_period_zone
ORDER BY legal_period_zone
