WITH cases AS (SELECT upkindnm, kindnm, age_group, sexcd, neuteryn, colornm, is_adopted, stay_days FROM ({{cases}})),
levels AS (
    SELECT
        factor,
        count(*) AS n,
        sum(is_adopted) AS adopted,
        count(*) * (SELECT avg(is_adopted) FROM cases) AS expected,
        avg(stay_days) - (SELECT avg(stay_days) FROM cases) AS stay_offset
    FROM cases UNPIVOT INCLUDE NULLS (level FOR factor IN (upkindnm, kindnm, age_group, sexcd, neuteryn, colornm))
    GROUP BY factor, level
)
SELECT
    factor,
    count(*) AS level_count,
    sum((adopted - expected) ** 2 / nullif(expected, 0) + (adopted - expected) ** 2 / nullif(n - expected, 0))
        AS adoption_chi_square,
    sqrt(adoption_chi_square / sum(n)) AS adoption_cramers_v,
    sum(n * stay_offset ** 2) / (SELECT nullif(count(*) * var_pop(stay_days), 0) FROM cases) AS stay_eta_squared
FROM levels
GROUP BY factor
