WITH daily AS (SELECT orgnm, found_on, count(*) AS n FROM ({{cases}}) WHERE found_on IS NOT NULL GROUP BY ALL),
baselines AS (
    SELECT this.orgnm, this.found_on, this.n AS total_cases, coalesce(other.n, 0) AS earlier
    FROM (SELECT *, found_on - unnest(generate_series(1, 28))::INT AS earlier_day FROM daily WHERE n >= 5) AS this
    LEFT JOIN daily AS other ON other.orgnm IS NOT DISTINCT FROM this.orgnm AND other.found_on = earlier_day
)
SELECT
    orgnm,
    found_on,
    total_cases,
    avg(earlier) AS baseline_mean,
    stddev_pop(earlier) AS baseline_sd,
    EXISTS (SELECT 1 FROM holiday_periods WHERE found_on BETWEEN start_date AND end_date) AS in_holiday
FROM baselines
GROUP BY orgnm, found_on, total_cases
HAVING total_cases > avg(earlier) + 3 * stddev_pop(earlier) + 1e-9
