WITH compared AS (
    SELECT
        *,
        try_cast(regexp_extract(replace(weight, ',', '.'), '[0-9.]+') AS DOUBLE) AS with_point,
        CASE
            WHEN count(*) OVER breed_and_age >= 20 THEN 'breed_and_age'
            WHEN count(*) OVER species_and_age >= 20 THEN 'species_and_age'
            ELSE 'species'
        END AS peers,
        CASE peers
            WHEN 'breed_and_age'
                THEN quantile_disc(kg, 0.5) OVER breed_and_age - quantile_disc(-kg, 0.5) OVER breed_and_age
            WHEN 'species_and_age'
                THEN quantile_disc(kg, 0.5) OVER species_and_age - quantile_disc(-kg, 0.5) OVER species_and_age
            ELSE quantile_disc(kg, 0.5) OVER species - quantile_disc(-kg, 0.5) OVER species
        END / 2 AS median_kg
    FROM ({{cases}})
    WHERE kg IS NOT NULL
    WINDOW
        breed_and_age AS (PARTITION BY upkindnm, kindnm, age_group),
        species_and_age AS (PARTITION BY upkindnm, age_group),
        species AS (PARTITION BY upkindnm)
)
SELECT
    desertionno, upkindnm, kindnm, age_group, weight, kg, peers, median_kg,
    list_filter([with_point, kg / 1000], lambda guess: guess <= median_kg * 10 AND guess * 10 >= median_kg)[1]
        AS suggested_kg
FROM compared
WHERE kg > median_kg * 10 OR kg * 10 < median_kg
