WITH derived AS (
    SELECT
        *,
        coalesce(happenyear, nullif(regexp_extract(happendt, '^[0-9]{4}'), '')) AS new_year,
        coalesce(upkindnm, nullif(regexp_extract(kindnm, '^\[([^\]]+)\]', 1), '')) AS new_species,
        regexp_replace(kindnm, '^\[[^\]]+\] *', '') AS new_breed
    FROM notices
)
SELECT
    * EXCLUDE (new_year, new_species, new_breed)
    REPLACE (new_year AS happenyear, new_species AS upkindnm, new_breed AS kindnm),
    new_year IS DISTINCT FROM derived.happenyear
    OR new_species IS DISTINCT FROM derived.upkindnm
    OR new_breed IS DISTINCT FROM derived.kindnm AS was_changed
FROM derived
