WITH placed AS (SELECT * FROM ({{cases}}) LEFT JOIN jurisdictions USING (orgnm)),
levels AS (
    SELECT 'nation' AS area_level, NULL AS parent, NULL AS province, NULL AS orgnm, is_adopted, is_euthanised FROM placed
    UNION ALL
    SELECT 'province', NULL, province, NULL, is_adopted, is_euthanised FROM placed
    UNION ALL
    SELECT 'jurisdiction', province, province, orgnm, is_adopted, is_euthanised FROM placed
)
SELECT
    area_level,
    province,
    orgnm,
    count(*) AS total_cases,
    CASE WHEN area_level <> 'nation' THEN 100 * count(*) / sum(count(*)) OVER (PARTITION BY area_level, parent) END
        AS parent_share,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM levels
GROUP BY area_level, parent, province, orgnm
