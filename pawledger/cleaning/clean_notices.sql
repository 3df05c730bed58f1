WITH filled AS (
    SELECT * REPLACE (
        coalesce(age, '0') AS age,
        coalesce(processstate, '알 수 없음') AS processstate,
        coalesce(specialmark, '일반') AS specialmark,
        found_year AS happenyear,
        CASE WHEN age IS NULL THEN 0 ELSE birth_year END AS birth_year
    )
    FROM ({{cases}})
)
SELECT
    desertionno, happendt, happenplace, kindnm, colornm, age, weight, sexcd, neuteryn, specialmark, noticeno,
    noticesdt, noticeedt, processstate, carenm, caretel, careaddr, orgnm, chargenm, officetel, filename,
    popfile, happenyear, careregno, upkindnm,
    substring(happendt, 5, 2) AS happenmonth,
    birth_year AS birthyear,
    try_cast(coalesce(happenyear::BIGINT - birth_year, 0) AS INT) AS calculated_age,
    nullif(try_cast(regexp_extract(weight, '[0-9.]+') AS FLOAT), 'inf') AS cleaned_weight,
    start_date,
    end_date,
    stay_days
FROM filled
