WITH cases AS ({{cases}}),
item_sets AS (
    SELECT outcome, array_to_string(list_filter(items, lambda item, i: chosen & (1 << (i - 1)) <> 0), ' & ') AS conditions
    FROM (
        SELECT *, unnest(range(1, 1 << len(items))) AS chosen
        FROM (
            SELECT
                outcome,
                list_sort(list_distinct([
                    'upkindnm=' || nullif(upkindnm, ''),
                    'kindnm=' || nullif(kindnm, ''),
                    'colornm=' || nullif(colornm, ''),
                    'sexcd=' || nullif(sexcd, ''),
                    'neuteryn=' || nullif(neuteryn, ''),
                    'age_group=' || age_group
                ])) AS items
            FROM cases
        )
    )
),
rules AS (
    SELECT conditions, outcome, (sum(count(*)) OVER (PARTITION BY conditions))::BIGINT AS total_cases, count(*) AS rule_cases
    FROM item_sets
    GROUP BY conditions, outcome
),
outcomes AS (SELECT outcome, count(*) AS outcome_cases, sum(count(*)) OVER () AS all_cases FROM cases GROUP BY outcome)
SELECT rules.*, rule_cases / total_cases AS confidence, rule_cases / total_cases / (outcome_cases / all_cases) AS lift
FROM rules JOIN outcomes USING (outcome)
WHERE outcome <> 'Other' AND 200 * rule_cases >= all_cases AND 5 * rule_cases * all_cases >= 6 * total_cases * outcome_cases
