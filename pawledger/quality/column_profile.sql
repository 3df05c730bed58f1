WITH cells AS (SELECT * FROM notices UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
commonest AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT
    column_name,
    (SELECT count(*) FROM notices) AS row_count,
    (SELECT count(*) FROM notices) - count(cell) AS null_count,
    count(*) FILTER (WHERE cell = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    any_value(top_value) AS top_value,
    coalesce(any_value(top_count), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE notices))
LEFT JOIN cells USING (column_name)
LEFT JOIN commonest USING (column_name)
GROUP BY column_name
