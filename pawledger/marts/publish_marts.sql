WITH published (table_name, row_count, fields) AS (
    SELECT 'hive_region_stats', count(*), [
        ('orgnm', 'string', count(orgnm)),
        ('total_cases', 'bigint', count(total_cases)),
        ('adoption_rate', 'string', count(adoption_rate)),
        ('euthanasia_rate', 'string', count(euthanasia_rate)),
        ('return_owner_rate', 'string', count(return_owner_rate)),
        ('euthanasia_to_natural_ratio', 'string', count(euthanasia_to_natural_ratio))
    ]
    FROM ({{region_stats}})
    UNION ALL
    SELECT 'hive_region_heatmap', count(*), [
        ('orgnm', 'string', count(orgnm)),
        ('happenmonth', 'string', count(happenmonth)),
        ('case_count', 'bigint', count(case_count))
    ]
    FROM ({{region_heatmap}})
    UNION ALL
    SELECT 'hive_kind_stats', count(*), [
        ('upkindnm', 'string', count(upkindnm)),
        ('is_mixed', 'string', count(is_mixed)),
        ('age_group', 'string', count(age_group)),
        ('total_cases', 'bigint', count(total_cases)),
        ('avg_weight', 'string', count(avg_weight)),
        ('avg_stay_days', 'string', count(avg_stay_days)),
        ('adoption_rate', 'string', count(adoption_rate)),
        ('euthanasia_rate', 'string', count(euthanasia_rate)),
        ('natural_death_rate', 'string', count(natural_death_rate))
    ]
    FROM ({{kind_stats}})
    UNION ALL
    SELECT 'hive_keyword_stats', count(*), [
        ('detailed_trait', 'string', count(detailed_trait)),
        ('total_cases', 'bigint', count(total_cases)),
        ('avg_stay_days', 'string', count(avg_stay_days)),
        ('adoption_rate', 'string', count(adoption_rate)),
        ('euthanasia_probability', 'string', count(euthanasia_probability))
    ]
    FROM ({{keyword_stats}})
    UNION ALL
    SELECT 'hive_timeline_stats', count(*), [
        ('stay_days', 'int', count(stay_days)),
        ('status_group', 'string', count(status_group)),
        ('animal_count', 'bigint', count(animal_count))
    ]
    FROM ({{timeline_stats}})
    UNION ALL
    SELECT 'hive_legal_zone_stats', count(*), [
        ('legal_period_zone', 'string', count(legal_period_zone)),
        ('zone_total_cases', 'bigint', count(zone_total_cases)),
        ('zone_adoption_rate', 'string', count(zone_adoption_rate)),
        ('zone_euthanasia_rate', 'string', count(zone_euthanasia_rate))
    ]
    FROM ({{legal_zone_stats}})
)
SELECT
    table_name,
    field[1] AS column_name,
    column_no::INT AS column_no,
    field[2] AS column_type,
    row_count,
    row_count - field[3] AS null_count
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no FROM published)
