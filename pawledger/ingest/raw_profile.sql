WITH files AS ({{parsed_csv_files}}),
names AS (SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no FROM files),
records AS (SELECT file_id, unnest(records) AS record FROM files),
cells AS (SELECT file_id, column_name, nullif(record[column_no], '') AS cell FROM names LEFT JOIN records USING (file_id))
SELECT
    column_name,
    (SELECT count(*) FROM records) AS row_count,
    (SELECT count(DISTINCT column_name) FROM names)::INT AS column_count,
    count(DISTINCT file_id) AS file_count,
    count(cell) AS filled_values,
    CASE
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (WHERE regexp_full_match(cell, '0[0-9]+')) AS leading_zero_values
FROM cells
GROUP BY column_name
