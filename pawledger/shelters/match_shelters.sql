WITH named AS (
    SELECT DISTINCT carenm, caretel, careaddr FROM notices
),
scored AS (
    SELECT
        n.*,
        s.careregno AS candidate,
        coalesce(nullif(replace(n.carenm, ' ', ''), '') = replace(s.carenm, ' ', ''), false)::INT
        + coalesce(nullif(regexp_replace(n.caretel, '[^0-9]', '', 'g'), '')
            = regexp_replace(s.caretel, '[^0-9]', '', 'g'), false)::INT
        + coalesce(nullif(replace(split_part(n.careaddr, '(', 1), ' ', ''), '')
            = replace(split_part(s.careaddr, '(', 1), ' ', ''), false)::INT AS agreeing
    FROM named n, shelters s
),
best AS (
    SELECT carenm, caretel, careaddr, count(*) AS candidates, min(candidate) AS candidate
    FROM (FROM scored WHERE agreeing >= 2 QUALIFY agreeing = max(agreeing) OVER (PARTITION BY carenm, caretel, careaddr))
    GROUP BY ALL
)
SELECT
    n.desertionno, n.careregno, n.carenm, n.caretel, n.careaddr,
    coalesce(s.careregno, CASE WHEN candidates = 1 THEN candidate END) AS matched_careregno,
    CASE
        WHEN s.careregno IS NOT NULL THEN 'number'
        WHEN candidates = 1 THEN 'details'
        WHEN candidates > 1 THEN 'ambiguous'
        ELSE 'unmatched'
    END AS match_kind
FROM notices n
LEFT JOIN shelters s ON s.careregno = n.careregno
LEFT JOIN best b
    ON b.carenm IS NOT DISTINCT FROM n.carenm
    AND b.caretel IS NOT DISTINCT FROM n.caretel
    AND b.careaddr IS NOT DISTINCT FROM n.careaddr
