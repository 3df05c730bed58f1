WITH versions AS ({{notice_versions}}),
courses AS (
    SELECT
        max(upkindnm) FILTER (WHERE version_no = 1) AS upkindnm,
        coalesce(min(changed_on) FILTER (WHERE is_closed), (SELECT max(changed_on) FROM versions)) - min(changed_on)
            AS duration,
        arg_min(outcome, version_no) FILTER (WHERE is_closed) AS outcome
    FROM versions
    GROUP BY desertionno
),
steps AS (
    SELECT
        days.upkindnm,
        day_no::INT AS day_no,
        count(*) AS at_risk,
        count(outcome) FILTER (WHERE duration = day_no) AS closings,
        count(*) FILTER (WHERE duration = day_no AND outcome = 'Adoption') AS adopted,
        count(*) FILTER (WHERE duration = day_no AND outcome = 'Euthanasia') AS euthanised
    FROM (SELECT DISTINCT upkindnm, duration AS day_no FROM courses WHERE outcome IS NOT NULL) AS days
    JOIN courses ON courses.upkindnm IS NOT DISTINCT FROM days.upkindnm AND duration >= day_no
    GROUP BY days.upkindnm, day_no
),
curve AS (
    SELECT *, coalesce(product(1 - closings / at_risk) OVER earlier, 1) AS open_before
    FROM steps
    WINDOW earlier AS (PARTITION BY upkindnm ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    upkindnm,
    day_no,
    at_risk,
    closings,
    open_before * (1 - closings / at_risk) AS still_open,
    sum(open_before * adopted / at_risk) OVER so_far AS adopted_by,
    sum(open_before * euthanised / at_risk) OVER so_far AS euthanised_by
FROM curve
WINDOW so_far AS (PARTITION BY upkindnm ORDER BY day_no)
