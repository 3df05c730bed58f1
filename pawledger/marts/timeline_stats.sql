SELECT stay_days, outcome AS status_group, count(*) AS animal_count
FROM ({{cases}})
WHERE outcome IN ('Adoption', 'Euthanasia')
GROUP BY ALL
ORDER BY stay_days, status_group
