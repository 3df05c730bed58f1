WITH rated AS (
    SELECT *, avg(is_adopted) OVER stratum AS adoption_share, avg(is_euthanised) OVER stratum AS euthanasia_share
    FROM ({{cases}})
    WINDOW stratum AS (PARTITION BY upkindnm, kindnm, age_group)
)
SELECT
    careregno,
    count(*) AS total_cases,
    sum(is_adopted)::BIGINT AS adopted,
    sum(is_euthanised)::BIGINT AS euthanised,
    sum(adoption_share) AS expected_adopted,
    sum(euthanasia_share) AS expected_euthanised,
    sum(is_adopted) / nullif(sum(adoption_share), 0) AS adoption_ratio,
    sum(is_euthanised) / nullif(sum(euthanasia_share), 0) AS euthanasia_ratio
FROM rated
WHERE careregno IS NOT NULL
GROUP BY careregno
