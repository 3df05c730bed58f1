SELECT
    orgnm,
    found_on,
    happenplace,
    kindnm,
    age,
    count(DISTINCT desertionno) AS animals,
    count(DISTINCT desertionno) FILTER (WHERE is_adopted = 1) AS adopted,
    count(DISTINCT desertionno) FILTER (WHERE has_died = 1) AS died,
    list_sort(list(DISTINCT desertionno)) AS members
FROM ({{parsed_notices}})
WHERE desertionno <> '' AND orgnm <> '' AND happenplace <> '' AND kindnm <> '' AND age <> '' AND found_on IS NOT NULL
GROUP BY orgnm, found_on, happenplace, kindnm, age
HAVING animals >= 3
