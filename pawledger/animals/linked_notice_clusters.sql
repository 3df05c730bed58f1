WITH RECURSIVE mentions AS (
    SELECT *
    FROM (
        SELECT desertionno, 'number' AS kind, noticeno AS shared FROM notices
        UNION
        SELECT desertionno, 'photo', popfile FROM notices
    )
    WHERE desertionno IS NOT NULL AND shared <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, shared) <= 10
),
links AS (SELECT a.desertionno AS here, b.desertionno AS there FROM mentions AS a JOIN mentions AS b USING (kind, shared)),
reachable (desertionno, reached) AS (
    SELECT desertionno, desertionno FROM notices WHERE desertionno IS NOT NULL
    UNION
    SELECT desertionno, there FROM reachable JOIN links ON here = reached
)
SELECT desertionno, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY desertionno
