WITH serials AS (
    SELECT DISTINCT
        regexp_extract(noticeno, '(?s)^(.+)-([0-9]{1,9})$', 1) AS series,
        regexp_extract(noticeno, '(?s)^(.+)-([0-9]{1,9})$', 2)::BIGINT AS serial
    FROM notices
    WHERE regexp_full_match(noticeno, '(?s).+-[0-9]{1,9}')
),
steps AS (SELECT *, lead(serial) OVER (PARTITION BY series ORDER BY serial) AS next_serial FROM serials)
SELECT series, serial + 1 AS first_missing, next_serial - 1 AS last_missing, next_serial - serial - 1 AS missing_count
FROM steps
WHERE next_serial > serial + 1
