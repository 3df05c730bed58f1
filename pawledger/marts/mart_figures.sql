-- Every figure of the six marts as text, with its mart, keys and name.
SELECT * FROM (
    SELECT 'region_stats', orgnm, NULL, NULL, measure, measure_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{region_stats}}))
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (orgnm))))
    UNION ALL
    SELECT 'region_heatmap', orgnm, happenmonth, NULL, measure, measure_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{region_heatmap}}))
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (orgnm, happenmonth))))
    UNION ALL
    SELECT 'kind_stats', upkindnm, is_mixed, age_group, measure, measure_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{kind_stats}}))
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (upkindnm, is_mixed, age_group))))
    UNION ALL
    SELECT 'keyword_stats', detailed_trait, NULL, NULL, measure, measure_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{keyword_stats}}))
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (detailed_trait))))
    UNION ALL
    SELECT 'timeline_stats', stay_days::VARCHAR, status_group, NULL, measure, measure_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{timeline_stats}}))
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (stay_days, status_group))))
    UNION ALL
    SELECT 'legal_zone_stats', legal_period_zone, NULL, NULL, measure, measure_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{legal_zone_stats}}))
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (legal_period_zone))))
) AS figures (mart, key_1, key_2, key_3, measure, measure_value)
