-- The jurisdictions of known population, with their cases and adoptions.
SELECT orgnm, province, population, count(is_adopted) AS total_cases, coalesce(sum(is_adopted), 0) AS adopted
FROM jurisdictions LEFT JOIN ({{cases}}) USING (orgnm)
WHERE population > 0
GROUP BY orgnm, province, population
