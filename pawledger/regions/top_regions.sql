SELECT
    (row_number() OVER (ORDER BY count(*) DESC, orgnm NULLS FIRST))::INT AS rank_no,
    orgnm,
    count(*) AS total_cases,
    100 * count(*) / sum(count(*)) OVER () AS case_share
FROM ({{cases}})
GROUP BY orgnm
QUALIFY rank_no <= 15
