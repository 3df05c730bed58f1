SELECT
    week_start,
    province,
    count(*) AS closings,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM (SELECT *, changed_on - unnest(range(7))::INT AS week_start FROM ({{notice_versions}}) WHERE is_closed)
LEFT JOIN jurisdictions USING (orgnm)
GROUP BY week_start, province
