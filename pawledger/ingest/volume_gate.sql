WITH totals AS (
    SELECT
        count(*) AS file_count,
        coalesce(sum(len(records)), 0)::BIGINT AS record_count,
        coalesce(sum(strlen(csv_text)), 0)::BIGINT AS total_bytes
    FROM csv_files JOIN ({{parsed_csv_files}}) USING (file_id)
)
SELECT *, total_bytes / 1048576 AS size_mb, total_bytes >= 100 * 1048576 AND record_count > 0 AS passed FROM totals
