WITH delivered AS (SELECT * FROM ({{ingest_pages}}) WHERE desertionno IS NOT NULL),
stored AS (
    SELECT desertionno, nullif(orgnm, '') AS orgnm, nullif(processstate, '') AS processstate
    FROM notices
    WHERE desertionno <> ''
),
agreeing AS (
    SELECT desertionno, processstate
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY desertionno ORDER BY page_id DESC, record_no DESC) = 1
    INTERSECT
    SELECT desertionno, processstate FROM stored
),
keys AS (
    SELECT
        min(orgnm) AS orgnm,
        desertionno IN (SELECT desertionno FROM delivered) AS in_pages,
        desertionno IN (SELECT desertionno FROM stored) AS in_table,
        desertionno IN (SELECT desertionno FROM agreeing) AS agrees
    FROM (SELECT desertionno, orgnm FROM delivered UNION ALL SELECT desertionno, orgnm FROM stored)
    GROUP BY desertionno
)
SELECT
    orgnm,
    count(*) FILTER (WHERE NOT in_table) AS only_in_pages,
    count(*) FILTER (WHERE NOT in_pages) AS only_in_table,
    count(*) FILTER (WHERE agrees) AS same_state,
    count(*) FILTER (WHERE in_pages AND in_table AND NOT agrees) AS other_state
FROM keys
GROUP BY orgnm
