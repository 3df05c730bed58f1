WITH monthly AS (
    SELECT orgnm, date_trunc('month', found_on)::DATE AS month_start, count(*) AS n
    FROM ({{cases}})
    WHERE found_on IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT this.*, other.n AS other_n, date_diff('month', other.month_start, this.month_start) AS months_back
    FROM monthly AS this JOIN monthly AS other ON this.orgnm IS NOT DISTINCT FROM other.orgnm
)
SELECT
    orgnm,
    month_start,
    n AS total_cases,
    coalesce(sum(other_n) FILTER (WHERE months_back = 1), 0)::BIGINT AS previous_month_cases,
    coalesce(sum(other_n) FILTER (WHERE months_back = 12), 0)::BIGINT AS year_ago_cases,
    (sum(other_n) FILTER (WHERE months_back BETWEEN 0 AND 11))::BIGINT AS trailing_12_cases,
    100 * (n - year_ago_cases) / nullif(year_ago_cases, 0) AS yearly_change
FROM pairs
GROUP BY orgnm, month_start, n
