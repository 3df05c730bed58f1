SELECT
    nullif(desertionno, '') AS desertionno,
    nullif(happendt, '') AS happendt,
    nullif(happenplace, '') AS happenplace,
    nullif(kindnm, '') AS kindnm,
    nullif(colornm, '') AS colornm,
    nullif(age, '') AS age,
    nullif(weight, '') AS weight,
    nullif(sexcd, '') AS sexcd,
    nullif(neuteryn, '') AS neuteryn,
    nullif(specialmark, '') AS specialmark,
    nullif(noticeno, '') AS noticeno,
    nullif(noticesdt, '') AS noticesdt,
    nullif(noticeedt, '') AS noticeedt,
    nullif(processstate, '') AS processstate,
    nullif(carenm, '') AS carenm,
    nullif(caretel, '') AS caretel,
    nullif(careaddr, '') AS careaddr,
    nullif(orgnm, '') AS orgnm,
    nullif(chargenm, '') AS chargenm,
    nullif(officetel, '') AS officetel,
    nullif(filename, '') AS filename,
    nullif(popfile, '') AS popfile,
    nullif(happenyear, '') AS happenyear,
    nullif(careregno, '') AS careregno,
    nullif(upkindnm, '') AS upkindnm
FROM notices
