WITH states AS (SELECT *, coalesce(processstate, '알 수 없음') AS state FROM ({{notice_versions}})),
entries AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY desertionno ORDER BY version_no)
),
moves AS (
    SELECT
        desertionno,
        state AS from_state,
        lead(state) OVER in_order AS to_state,
        (epoch_us(lead(changed_at) OVER in_order) - epoch_us(changed_at)) / 86400e6 AS duration
    FROM entries
    WINDOW in_order AS (PARTITION BY desertionno ORDER BY version_no)
)
SELECT
    from_state,
    to_state,
    count(*) AS transitions,
    count(DISTINCT desertionno) AS notice_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS from_share,
    avg(duration) AS avg_days
FROM moves
WHERE to_state IS NOT NULL
GROUP BY from_state, to_state
