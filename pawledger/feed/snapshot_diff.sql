WITH versions AS ({{notice_versions}}),
snapshots AS (
    SELECT
        desertionno,
        arg_max(update_id, version_no) FILTER (WHERE received_on < DATE '2025-01-01') AS old_id,
        arg_max(update_id, version_no) AS new_id
    FROM versions
    GROUP BY desertionno
),
cells AS (
    SELECT DISTINCT update_id, column_name, cell
    FROM notice_updates
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (update_id, received_at, changed_at))))
)
SELECT
    desertionno,
    CASE WHEN old_id IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
    string_agg(earlier.column_name, ',' ORDER BY earlier.column_name)
        FILTER (WHERE earlier.cell IS DISTINCT FROM later.cell) AS changed_columns,
    max(earlier.cell) FILTER (WHERE later.column_name = 'processstate') AS old_state,
    max(later.cell) FILTER (WHERE later.column_name = 'processstate') AS new_state
FROM snapshots
JOIN cells AS later ON later.update_id = new_id
LEFT JOIN cells AS earlier ON earlier.update_id = old_id AND earlier.column_name = later.column_name
GROUP BY desertionno, old_id
HAVING old_id IS NULL OR changed_columns IS NOT NULL
