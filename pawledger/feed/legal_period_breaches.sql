WITH decisions AS (
    SELECT *
    FROM ({{notice_versions}})
    WHERE outcome IN ('Adoption', 'Euthanasia')
    QUALIFY version_no = min(version_no) OVER (PARTITION BY desertionno)
)
SELECT
    desertionno,
    update_id,
    orgnm,
    careregno,
    outcome AS status_group,
    changed_on AS decided_on,
    (changed_on - start_date)::INT AS days_after_start,
    coalesce(regexp_matches(specialmark, '피부병|골절|외상|질병'), false) AS has_medical_remark
FROM decisions
WHERE changed_on - start_date <= 10
