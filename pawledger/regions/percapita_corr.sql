WITH populated AS ({{populated_jurisdictions}}),
points AS (
    SELECT 'jurisdiction' AS area_level, total_cases / population AS x, adopted / total_cases AS y
    FROM populated
    WHERE total_cases > 0
    UNION ALL
    SELECT 'province', sum(total_cases) / sum(population), sum(adopted) / sum(total_cases)
    FROM populated
    GROUP BY province
    HAVING sum(total_cases) > 0
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY area_level ORDER BY x) AS x_no,
        row_number() OVER (PARTITION BY area_level ORDER BY y) AS y_no
    FROM points
),
ranked AS (
    SELECT *, avg(x_no) OVER (PARTITION BY area_level, x) AS x_rank, avg(y_no) OVER (PARTITION BY area_level, y) AS y_rank
    FROM numbered
)
SELECT
    area_level,
    count(x) AS areas,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS pearson,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x_rank, y_rank) END AS spearman
FROM (VALUES ('jurisdiction'), ('province')) AS levels (area_level)
LEFT JOIN ranked USING (area_level)
GROUP BY area_level
