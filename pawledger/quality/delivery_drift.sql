WITH sides AS (
    SELECT *, true AS is_stored FROM ({{clean_notices}})
    UNION ALL
    SELECT *, false FROM ({{preprocess_csv_files}})
),
labelled AS (
    SELECT
        happenyear,
        is_stored,
        unnest(['orgnm', 'happenmonth', 'upkindnm', 'processstate', 'is_mixed', 'age_group', 'detailed_trait',
                'legal_period_zone']) AS dimension,
        unnest([
            orgnm, happenmonth, upkindnm, processstate,
            CASE WHEN kindnm LIKE '%믹스%' THEN 'Mixed' ELSE 'Purebred' END,
            CASE WHEN calculated_age <= 2 THEN 'Baby' WHEN calculated_age <= 7 THEN 'Adult' ELSE 'Senior' END,
            CASE
                WHEN regexp_matches(specialmark, '사나움|입질|경계|짖음') THEN 'Behavioral_Issue'
                WHEN regexp_matches(specialmark, '피부병|골절|외상|질병') THEN 'Medical_Issue'
                WHEN regexp_matches(specialmark, '온순|애교|친화|사람좋아') THEN 'Socialized'
                ELSE 'Normal_Status'
            END,
            CASE WHEN stay_days <= 10 THEN 'Within' WHEN stay_days <= 20 THEN 'Critical' ELSE 'Overdue' END
        ]) AS value
    FROM sides
),
counts AS (
    SELECT
        happenyear,
        dimension,
        count(*) FILTER (is_stored) AS old,
        count(*) FILTER (NOT is_stored) AS new,
        sum(old) OVER (PARTITION BY happenyear, dimension)::BIGINT AS stored_rows,
        sum(new) OVER (PARTITION BY happenyear, dimension)::BIGINT AS delivered_rows
    FROM labelled
    GROUP BY happenyear, dimension, value
)
SELECT
    happenyear, dimension, stored_rows, delivered_rows,
    count(*) FILTER (old = 0) AS new_values,
    count(*) FILTER (new = 0) AS lost_values,
    sum(abs(old / nullif(stored_rows, 0) - new / nullif(delivered_rows, 0))) / 2 AS distance,
    distance IS NOT NULL AND 5 * sum(abs(old * delivered_rows - new * stored_rows)) <= stored_rows * delivered_rows AS passed
FROM counts
GROUP BY happenyear, dimension, stored_rows, delivered_rows
