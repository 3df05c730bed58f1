WITH cases AS ({{cases}}),
mentions AS (
    SELECT
        is_adopted,
        is_euthanised,
        unnest(list_distinct(list_transform(regexp_extract_all(specialmark, '[가-힣A-Za-z]+'), lambda word: lower(word))))
            AS term
    FROM cases
)
SELECT
    term,
    count(*) AS total_cases,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate,
    avg(is_adopted) / (SELECT nullif(avg(is_adopted), 0) FROM cases) AS adoption_lift,
    avg(is_euthanised) / (SELECT nullif(avg(is_euthanised), 0) FROM cases) AS euthanasia_lift
FROM mentions
GROUP BY term
HAVING count(*) >= 20
