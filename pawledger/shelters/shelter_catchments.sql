WITH RECURSIVE pairs AS (
    SELECT orgnm, careregno, count(DISTINCT desertionno) AS animals
    FROM notices
    WHERE desertionno IS NOT NULL AND orgnm IS NOT NULL AND careregno IS NOT NULL
    GROUP BY orgnm, careregno
),
uses AS (SELECT orgnm, careregno FROM pairs WHERE animals >= 5),
links AS (SELECT a.orgnm AS here, b.orgnm AS there FROM uses AS a JOIN uses AS b USING (careregno)),
reachable (orgnm, reached) AS (
    SELECT orgnm, orgnm FROM pairs
    UNION
    SELECT orgnm, there FROM reachable JOIN links ON here = reached
)
SELECT
    reachable.orgnm,
    min(reached) AS catchment_id,
    count(DISTINCT reached) AS jurisdiction_count,
    count(DISTINCT careregno) AS shelter_count
FROM reachable LEFT JOIN uses ON uses.orgnm = reached
GROUP BY reachable.orgnm
