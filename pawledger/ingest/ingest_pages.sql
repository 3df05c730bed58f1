SELECT
    page_id,
    run_id,
    request_year,
    page_no,
    record_no::INT AS record_no,
    nullif(json_extract_string(record, '$.desertionNo'), '') AS desertionno,
    nullif(json_extract_string(record, '$.happenDt'), '') AS happendt,
    nullif(json_extract_string(record, '$.happenPlace'), '') AS happenplace,
    nullif(json_extract_string(record, '$.kindNm'), '') AS kindnm,
    nullif(json_extract_string(record, '$.colorNm'), '') AS colornm,
    nullif(json_extract_string(record, '$.age'), '') AS age,
    nullif(json_extract_string(record, '$.weight'), '') AS weight,
    nullif(json_extract_string(record, '$.sexCd'), '') AS sexcd,
    nullif(json_extract_string(record, '$.neuterYn'), '') AS neuteryn,
    nullif(json_extract_string(record, '$.specialMark'), '') AS specialmark,
    nullif(json_extract_string(record, '$.noticeNo'), '') AS noticeno,
    nullif(json_extract_string(record, '$.noticeSdt'), '') AS noticesdt,
    nullif(json_extract_string(record, '$.noticeEdt'), '') AS noticeedt,
    nullif(json_extract_string(record, '$.processState'), '') AS processstate,
    nullif(json_extract_string(record, '$.careNm'), '') AS carenm,
    nullif(json_extract_string(record, '$.careTel'), '') AS caretel,
    nullif(json_extract_string(record, '$.careAddr'), '') AS careaddr,
    nullif(json_extract_string(record, '$.orgNm'), '') AS orgnm,
    nullif(json_extract_string(record, '$.chargeNm'), '') AS chargenm,
    nullif(json_extract_string(record, '$.officetel'), '') AS officetel,
    nullif(json_extract_string(record, '$.filename'), '') AS filename,
    nullif(json_extract_string(record, '$.popfile'), '') AS popfile,
    nullif(json_extract_string(record, '$.happenYear'), '') AS happenyear,
    nullif(json_extract_string(record, '$.careRegNo'), '') AS careregno,
    nullif(json_extract_string(record, '$.upKindNm'), '') AS upkindnm
FROM (
    SELECT page_id, run_id, request_year, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM ({{parsed_pages}})
)
