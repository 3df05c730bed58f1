WITH marked AS (
    -- A bar goes after every verb ending, and is taken back where a negation follows.
    SELECT
        *,
        regexp_replace(
            regexp_replace(replace(specialmark, '|', '#'), '([음함움됨림김킴님고며]|으나|지만|없이|없어|편|의심) +', '\1|', 'g'),
            '\|((전혀 |거의 |별로 )?(없|않|아님|아니|[못안] ?[함하]|안 ?보[임이]|음성|\(-\)))', ' \1', 'g'
        ) AS remark
    FROM ({{cases}})
),
undenied AS (
    SELECT
        * EXCLUDE (remark),
        array_to_string([
            clause FOR clause IN regexp_split_to_array(remark, '[|,./;!?\r\n]')
            IF NOT regexp_matches(clause, '없|않|아님|아니|[못안] ?[함하]|안 ?보[임이]|음성|\(-\)|(^|[^가-힣])[안못] [가-힣]')
        ], ',') AS affirmed
    FROM marked
),
classified AS (
    SELECT
        *,
        list_transform([specialmark, affirmed], lambda remark: CASE
            WHEN regexp_matches(remark, '사나움|입질|경계|짖음') THEN 'Behavioral_Issue'
            WHEN regexp_matches(remark, '피부병|골절|외상|질병') THEN 'Medical_Issue'
            WHEN regexp_matches(remark, '온순|애교|친화|사람좋아') THEN 'Socialized'
            ELSE 'Normal_Status'
        END) AS traits
    FROM undenied
)
SELECT
    traits[1] AS published_trait,
    traits[2] AS affirmed_trait,
    count(*) AS total_cases,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY published_trait) AS trait_share,
    100 * avg(is_adopted) AS adoption_rate,
    100 * avg(is_euthanised) AS euthanasia_rate
FROM classified
GROUP BY published_trait, affirmed_trait
