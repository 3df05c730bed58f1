WITH sightings AS (
    SELECT desertionno, found_on, orgnm, happenplace, kindnm, colornm, sexcd, age
    FROM ({{parsed_notices}})
    WHERE desertionno <> '' AND orgnm <> '' AND happenplace <> '' AND kindnm <> ''
        AND colornm <> '' AND sexcd <> '' AND age <> ''
)
SELECT
    later.desertionno,
    later.found_on,
    earlier.desertionno AS earlier_desertionno,
    earlier.found_on AS earlier_found_on,
    (later.found_on - earlier.found_on)::INT AS gap_days
FROM sightings AS later JOIN sightings AS earlier USING (orgnm, happenplace, kindnm, colornm, sexcd, age)
WHERE later.desertionno <> earlier.desertionno AND later.found_on - earlier.found_on BETWEEN 1 AND 90
QUALIFY row_number() OVER (
    PARTITION BY later.desertionno, later.found_on ORDER BY earlier.found_on DESC, earlier.desertionno
) = 1
