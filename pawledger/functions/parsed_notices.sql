-- Every notice as stored, with the facts that can be read from its text.
SELECT
    *,
    (end_date - start_date)::INT AS stay_days,
    CASE
        WHEN found_year::BIGINT - birth_year BETWEEN 0 AND 2 THEN 'Baby(0-2)'
        WHEN found_year::BIGINT - birth_year BETWEEN 3 AND 7 THEN 'Adult(3-7)'
        WHEN found_year::BIGINT - birth_year > 7 THEN 'Senior(8+)'
        ELSE 'Unknown'
    END AS age_group,
    CASE
        WHEN is_adopted = 1 THEN 'Adoption'
        WHEN is_euthanised = 1 THEN 'Euthanasia'
        WHEN is_returned = 1 THEN 'Return'
        WHEN has_died = 1 THEN 'Natural_Death'
        ELSE 'Other'
    END AS outcome
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(noticesdt, '[0-9]{8}') AND noticesdt >= '0001'
            THEN try_strptime(noticesdt, '%Y%m%d')::DATE END AS start_date,
        CASE WHEN regexp_full_match(noticeedt, '[0-9]{8}') AND noticeedt >= '0001'
            THEN try_strptime(noticeedt, '%Y%m%d')::DATE END AS end_date,
        CASE WHEN regexp_full_match(happendt, '[0-9]{8}') AND happendt >= '0001'
            THEN try_strptime(happendt, '%Y%m%d')::DATE END AS found_on,
        CASE WHEN regexp_full_match(happenyear, ' *[+-]?[0-9]+ *') THEN try_cast(happenyear AS INT) END AS found_year,
        try_cast(regexp_extract(age, '[0-9]+') AS INT) AS birth_year,
        nullif(try_cast(regexp_extract(weight, '[0-9.]+') AS DOUBLE), 'inf') AS kg,
        coalesce(processstate LIKE '종료%', false) AS is_closed,
        coalesce(processstate LIKE '%입양%', false)::INT AS is_adopted,
        coalesce(processstate LIKE '%안락사%', false)::INT AS is_euthanised,
        coalesce(processstate LIKE '%반환%', false)::INT AS is_returned,
        coalesce(processstate LIKE '%자연사%', false)::INT AS has_died
    FROM notices
)
