WITH notices AS ({{load_raw_csv}})
SELECT
    csv_files.file_id,
    count(*) FILTER (WHERE stay_days >= 0) AS kept_rows,
    count(records.file_id) - kept_rows AS rejected_rows,
    coalesce(sum(stay_days) FILTER (WHERE stay_days >= 0), 0)::BIGINT AS stay_days_sum
FROM csv_files LEFT JOIN ({{parsed_notices}}) AS records ON records.file_id = csv_files.file_id
GROUP BY csv_files.file_id
