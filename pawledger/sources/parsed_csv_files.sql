-- Every CSV file with its lower-cased header and its records, each a list of values.
WITH split AS (
    SELECT
        file_id,
        list_transform(
            regexp_extract_all(regexp_replace(csv_text, '^\x{feff}', ''), '(?:"[^"]*"|[^"\r\n])+'),
            lambda line: list_transform(
                regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
                lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            )
        ) AS lines
    FROM csv_files
)
SELECT file_id, list_transform(lines[1], lambda name: lower(name)) AS header, lines[2:] AS records
FROM split
