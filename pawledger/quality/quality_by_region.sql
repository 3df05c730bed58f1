WITH faults AS (
    SELECT
        orgnm,
        desertionno IS NULL AS null_key,
        found_on IS NULL AS bad_found_date,
        stay_days IS NULL OR stay_days < 0 AS bad_period,
        age IS NULL AS null_age,
        age IS NOT NULL AND (birth_year IS NULL OR found_year IS NULL OR birth_year > found_year) AS bad_age,
        kg IS NULL AS bad_weight,
        processstate IS NULL AS null_state
    FROM ({{parsed_notices}})
)
SELECT
    orgnm,
    count(*) AS total_rows,
    count(*) FILTER (WHERE null_key) AS null_key,
    count(*) FILTER (WHERE bad_found_date) AS bad_found_date,
    count(*) FILTER (WHERE bad_period) AS bad_period,
    count(*) FILTER (WHERE null_age) AS null_age,
    count(*) FILTER (WHERE bad_age) AS bad_age,
    count(*) FILTER (WHERE bad_weight) AS bad_weight,
    count(*) FILTER (WHERE null_state) AS null_state,
    count(*) FILTER (WHERE NOT (null_key OR bad_found_date OR bad_period OR null_age OR bad_age OR bad_weight OR null_state))
        AS faultless_rows
FROM faults
GROUP BY orgnm
