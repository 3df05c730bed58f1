WITH cells AS (
    SELECT DISTINCT * FROM notices UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (desertionno))))
),
differing AS (
    SELECT desertionno, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM (SELECT desertionno, column_name FROM cells GROUP BY ALL HAVING count(*) > 1)
    GROUP BY desertionno
)
SELECT desertionno, row_count, distinct_rows, coalesce(names, '') AS differing_columns
FROM (SELECT desertionno, count(*) AS row_count FROM notices GROUP BY desertionno)
JOIN (SELECT desertionno, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM notices) GROUP BY desertionno)
    USING (desertionno)
LEFT JOIN differing USING (desertionno)
WHERE row_count > 1
