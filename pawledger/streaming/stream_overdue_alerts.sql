WITH versions AS ({{notice_versions}})
SELECT
    desertionno,
    max(orgnm) FILTER (WHERE version_no = 1) AS orgnm,
    max(careregno) FILTER (WHERE version_no = 1) AS careregno,
    min(changed_at) AS opened_at,
    min(changed_at) + INTERVAL 480 HOUR AS due_at,
    min(changed_at) FILTER (WHERE is_closed) AS closed_at
FROM versions
GROUP BY desertionno
HAVING due_at <= (SELECT max(changed_at) FROM versions) AND (closed_at IS NULL OR closed_at > due_at)
