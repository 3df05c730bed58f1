SELECT *, count(*) OVER (PARTITION BY desertionno) - 1 AS dropped_rows
FROM notice_updates
QUALIFY row_number() OVER (PARTITION BY desertionno ORDER BY received_at, update_id) = 1
