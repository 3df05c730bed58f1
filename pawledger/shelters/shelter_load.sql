SELECT
    coalesce(shelters.careregno, cases.careregno) AS careregno,
    shelters.careregno IS NOT NULL AS is_registered,
    shelters.carenm,
    capacity,
    count(stay_days) AS total_cases,
    count(DISTINCT cases.orgnm) AS regions_served,
    avg(stay_days) AS avg_stay_days,
    median(stay_days) AS median_stay_days,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM shelters FULL JOIN ({{cases}}) AS cases ON shelters.careregno = cases.careregno
GROUP BY ALL
