WITH found AS (SELECT found_on FROM ({{cases}})),
periods AS (SELECT *, year(start_date) AS start_year FROM holiday_periods WHERE end_date >= start_date),
year_days AS (
    SELECT DISTINCT
        start_year,
        unnest(generate_series(make_date(start_year, 1, 1), make_date(start_year, 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM periods
),
ordinary AS (
    SELECT start_year, count(found_on) / count(DISTINCT day) AS outside_mean
    FROM year_days LEFT JOIN found ON found_on = day
    WHERE NOT EXISTS (SELECT 1 FROM periods WHERE day BETWEEN start_date AND end_date)
    GROUP BY start_year
),
inside AS (
    SELECT period_id, period_name, start_year, (end_date - start_date + 1)::INT AS period_days, count(found_on) AS total_cases
    FROM periods LEFT JOIN found ON found_on BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT
    period_id,
    period_name,
    period_days,
    total_cases,
    total_cases / period_days AS inside_mean,
    outside_mean,
    total_cases / period_days / nullif(outside_mean, 0) AS surge_ratio
FROM inside LEFT JOIN ordinary USING (start_year)
