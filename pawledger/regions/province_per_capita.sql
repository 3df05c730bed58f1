SELECT
    province,
    sum(population)::BIGINT AS population,
    sum(total_cases)::BIGINT AS total_cases,
    100000 * sum(total_cases) / sum(population) AS cases_per_100k,
    100 * sum(adopted) / nullif(sum(total_cases), 0) AS adoption_rate
FROM ({{populated_jurisdictions}})
GROUP BY province
