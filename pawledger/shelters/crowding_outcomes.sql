SELECT
    CASE WHEN capacity > 0 THEN least(8, 4 * occupancy // capacity) END::INT AS load_band,
    count(*) AS total_cases,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM ({{cases}}) AS cases
JOIN ({{daily_occupancy}}) AS days ON days.careregno = cases.careregno AND day = end_date
LEFT JOIN shelters ON shelters.careregno = cases.careregno
WHERE desertionno IS NOT NULL
GROUP BY load_band
