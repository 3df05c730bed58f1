SELECT
    orgnm,
    (row_number() OVER (PARTITION BY orgnm ORDER BY count(*) DESC, place))::INT AS rank_no,
    place,
    count(*) AS total_cases,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY orgnm) AS case_share
FROM (SELECT orgnm, array_to_string(regexp_extract_all(happenplace, '[^ ]+'), ' ') AS place FROM ({{cases}}))
WHERE place <> ''
GROUP BY orgnm, place
QUALIFY rank_no <= 10
