WITH notices AS ({{load_raw_csv}})
SELECT * FROM ({{clean_notices}})
