SELECT
    desertionno,
    coalesce(first(trait ORDER BY priority, rule_id), 'Normal_Status') AS trait,
    first(rule_id ORDER BY priority, rule_id) AS rule_id,
    count(rule_id)::INT AS matched_rules
FROM (SELECT desertionno, specialmark, row_number() OVER () AS row_no FROM notices)
LEFT JOIN trait_rules ON keyword <> '' AND contains(specialmark, keyword)
GROUP BY row_no, desertionno
