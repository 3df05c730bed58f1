SELECT
    file_id,
    nullif(record[list_position(header, 'desertionno')], '') AS desertionno,
    nullif(record[list_position(header, 'happendt')], '') AS happendt,
    nullif(record[list_position(header, 'happenplace')], '') AS happenplace,
    nullif(record[list_position(header, 'kindnm')], '') AS kindnm,
    nullif(record[list_position(header, 'colornm')], '') AS colornm,
    nullif(record[list_position(header, 'age')], '') AS age,
    nullif(record[list_position(header, 'weight')], '') AS weight,
    nullif(record[list_position(header, 'sexcd')], '') AS sexcd,
    nullif(record[list_position(header, 'neuteryn')], '') AS neuteryn,
    nullif(record[list_position(header, 'specialmark')], '') AS specialmark,
    nullif(record[list_position(header, 'noticeno')], '') AS noticeno,
    nullif(record[list_position(header, 'noticesdt')], '') AS noticesdt,
    nullif(record[list_position(header, 'noticeedt')], '') AS noticeedt,
    nullif(record[list_position(header, 'processstate')], '') AS processstate,
    nullif(record[list_position(header, 'carenm')], '') AS carenm,
    nullif(record[list_position(header, 'caretel')], '') AS caretel,
    nullif(record[list_position(header, 'careaddr')], '') AS careaddr,
    nullif(record[list_position(header, 'orgnm')], '') AS orgnm,
    nullif(record[list_position(header, 'chargenm')], '') AS chargenm,
    nullif(record[list_position(header, 'officetel')], '') AS officetel,
    nullif(record[list_position(header, 'filename')], '') AS filename,
    nullif(record[list_position(header, 'popfile')], '') AS popfile,
    nullif(record[list_position(header, 'happenyear')], '') AS happenyear,
    nullif(record[list_position(header, 'careregno')], '') AS careregno,
    nullif(record[list_position(header, 'upkindnm')], '') AS upkindnm
FROM (SELECT file_id, header, unnest(records) AS record FROM ({{parsed_csv_files}}))
