WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY request_year) AS year_records
    FROM (SELECT request_year, unnest(records) AS record FROM ({{parsed_pages}}))
),
entries AS (
    SELECT *, json_extract(record, '/' || key_name) AS content
    FROM (SELECT *, unnest(json_keys(record)) AS key_name FROM records)
)
SELECT
    request_year,
    key_name,
    key_name IN (
        'desertionNo', 'happenDt', 'happenPlace', 'kindNm', 'colorNm', 'age', 'weight', 'sexCd', 'neuterYn',
        'specialMark', 'noticeNo', 'noticeSdt', 'noticeEdt', 'processState', 'careNm', 'careTel', 'careAddr',
        'orgNm', 'chargeNm', 'officetel', 'filename', 'popfile', 'happenYear', 'careRegNo', 'upKindNm'
    ) AS is_known,
    count(*) AS present,
    year_records - count(*) AS absent,
    count(*) FILTER (WHERE json_type(content) = 'NULL' OR content::VARCHAR = '""') AS blank,
    count(*) FILTER (WHERE json_type(content) NOT IN ('NULL', 'VARCHAR')) AS non_text
FROM entries
GROUP BY request_year, key_name, year_records
