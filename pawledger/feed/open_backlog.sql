WITH versions AS (SELECT *, make_timestamp(epoch_us(changed_at)) AS changed FROM ({{notice_versions}})),
reports AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed)), max(changed), INTERVAL 1 MONTH)) AS report_time
    FROM versions
),
standing AS (
    SELECT *, report_time::DATE - min(changed_on) OVER (PARTITION BY desertionno) AS days_open
    FROM reports JOIN versions ON changed <= report_time
    QUALIFY version_no = max(version_no) OVER (PARTITION BY report_time, desertionno)
)
SELECT
    report_time::DATE AS as_of,
    orgnm,
    count(*) AS open_cases,
    count(*) FILTER (WHERE days_open <= 10) AS up_to_10_days,
    count(*) FILTER (WHERE days_open BETWEEN 11 AND 20) AS from_11_to_20_days,
    count(*) FILTER (WHERE days_open > 20) AS over_20_days
FROM standing
WHERE NOT is_closed
GROUP BY report_time, orgnm
