WITH versions AS (SELECT *, date_trunc('month', received_on)::DATE AS arrival_month FROM ({{notice_versions}})),
standing AS (
    SELECT *
    FROM (SELECT DISTINCT arrival_month AS batch_month FROM versions)
    JOIN versions ON arrival_month <= batch_month
    QUALIFY version_no = max(version_no) OVER (PARTITION BY batch_month, desertionno)
)
SELECT
    batch_month,
    orgnm,
    count(*) AS total_cases,
    sum(is_adopted)::BIGINT AS adopted,
    sum(is_euthanised)::BIGINT AS euthanised,
    sum(is_returned)::BIGINT AS returned,
    sum(has_died)::BIGINT AS died
FROM standing
WHERE stay_days >= 0
GROUP BY batch_month, orgnm
