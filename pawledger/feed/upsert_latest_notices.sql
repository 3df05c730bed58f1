WITH latest AS (SELECT * FROM ({{notice_versions}}) WHERE is_latest)
SELECT
    desertionno, happendt, happenplace, kindnm, colornm, age, weight, sexcd, neuteryn, specialmark, noticeno,
    noticesdt, noticeedt, processstate, carenm, caretel, careaddr, orgnm, chargenm, officetel, filename,
    popfile, happenyear, careregno, upkindnm, update_id, changed_at
FROM latest
UNION ALL
SELECT *, NULL, NULL FROM notices ANTI JOIN latest USING (desertionno)
