WITH versions AS ({{notice_versions}})
SELECT
    adoption.update_id AS adoption_update_id,
    comeback.update_id AS comeback_update_id,
    desertionno,
    adoption.changed_at AS adopted_at,
    comeback.changed_at AS back_at,
    comeback.careregno
FROM versions AS adoption JOIN versions AS comeback USING (desertionno)
WHERE adoption.is_adopted = 1
    AND comeback.processstate = '보호중'
    AND comeback.changed_at > adoption.changed_at
    AND comeback.changed_at <= adoption.changed_at + INTERVAL 720 HOUR
