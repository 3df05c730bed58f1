WITH cases AS ({{cases}}),
breakdowns AS (
    SELECT 'both' AS breakdown, sexcd, neuteryn, is_adopted, is_euthanised FROM cases
    UNION ALL
    SELECT 'sex', sexcd, NULL, is_adopted, is_euthanised FROM cases
    UNION ALL
    SELECT 'neuter', NULL, neuteryn, is_adopted, is_euthanised FROM cases
    UNION ALL
    SELECT 'all', NULL, NULL, is_adopted, is_euthanised FROM cases
)
SELECT
    breakdown,
    sexcd,
    neuteryn,
    count(*) AS total_cases,
    100 * count(*) / (SELECT count(*) FROM cases) AS case_share,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM breakdowns
GROUP BY breakdown, sexcd, neuteryn
