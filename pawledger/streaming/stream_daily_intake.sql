SELECT orgnm, found_on, count(DISTINCT desertionno) AS animals, count(*) AS deliveries
FROM ({{cases}})
WHERE desertionno IS NOT NULL AND found_on IS NOT NULL
GROUP BY orgnm, found_on
