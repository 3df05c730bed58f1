SELECT
    desertionno, happendt, happenplace, kindnm, colornm, age, weight, sexcd, neuteryn, specialmark, noticeno,
    noticesdt, noticeedt, processstate, carenm, caretel, careaddr, orgnm, chargenm, officetel, filename,
    popfile, happenyear, careregno, upkindnm,
    CASE
        WHEN coalesce(noticesdt, '') = '' THEN 'start_missing'
        WHEN start_date IS NULL THEN 'start_invalid'
        WHEN coalesce(noticeedt, '') = '' THEN 'end_missing'
        WHEN end_date IS NULL THEN 'end_invalid'
        ELSE 'end_before_start'
    END AS reason
FROM ({{parsed_notices}})
WHERE stay_days IS NULL OR stay_days < 0
