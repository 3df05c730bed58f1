WITH keywords AS (
    SELECT unnest([
        '사나움', '입질', '경계', '짖음', '피부병', '골절', '외상', '질병', '온순', '애교', '친화', '사람좋아'
    ]) AS keyword
)
SELECT
    a.keyword AS keyword_a,
    b.keyword AS keyword_b,
    count(*) AS total_cases,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM ({{cases}})
JOIN keywords AS a ON contains(specialmark, a.keyword)
JOIN keywords AS b ON contains(specialmark, b.keyword) AND a.keyword <= b.keyword
GROUP BY keyword_a, keyword_b
