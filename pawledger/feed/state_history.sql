WITH islands AS (
    SELECT *, version_no - row_number() OVER (PARTITION BY desertionno, processstate, careregno ORDER BY version_no) AS island
    FROM ({{notice_versions}})
),
spells AS (
    SELECT desertionno, processstate, careregno, min(version_no) AS opening, min(changed_at) AS valid_from, count(*) AS size
    FROM islands
    GROUP BY desertionno, processstate, careregno, island
)
SELECT
    desertionno,
    (row_number() OVER in_order)::INT AS spell_no,
    processstate,
    careregno,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current,
    size AS version_count
FROM spells
WINDOW in_order AS (PARTITION BY desertionno ORDER BY opening)
