SELECT
    nullif(regexp_extract(orgnm, '[^ ]+'), '') AS from_province,
    nullif(regexp_extract(careaddr, '[^ ]+'), '') AS to_province,
    count(*) AS total_cases,
    count(DISTINCT careregno) AS shelter_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_province) AS origin_share,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM ({{cases}})
GROUP BY from_province, to_province
