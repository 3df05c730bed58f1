SELECT
    upkindnm,
    kindnm,
    age_group,
    count(*) AS total_cases,
    avg(kg) AS avg_weight,
    avg(stay_days) AS avg_stay_days,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate,
    100 * avg(has_died) AS natural_death_rate
FROM ({{cases}})
GROUP BY upkindnm, kindnm, age_group
