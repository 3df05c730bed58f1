SELECT
    file_id,
    file_name,
    first_value(file_id) OVER (PARTITION BY csv_text ORDER BY written_at, file_id) AS original_file_id,
    len(records) AS record_count
FROM csv_files JOIN ({{parsed_csv_files}}) USING (file_id)
QUALIFY file_id <> original_file_id AND record_count > 0
