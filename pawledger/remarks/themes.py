"""Extract recurring themes from remarks without a keyword list.

A remark is a short list of unrelated observations, such as "red collar, matted coat", which topic models
mix arbitrarily. Instead, clauses are grouped into themes by their head word, which in Korean usually comes
last: "wears" in "red collar wears". Clauses that share only a non-head word, such as "wary of people"
and "likes people", are not grouped together. Negated clauses form separate themes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pawledger.cleaning.clean import cases
from pawledger.functions.labels import first_matching_label
from pawledger.functions.numbers import percent
from pawledger.functions.outcomes import (
    count_columns,
    outcome_counts,
    outcome_rates,
    summed_counts,
)
from pawledger.functions.text import contains_any, extract_terms
from pawledger.operators.joins import join_lookup
from pawledger.operators.ranking import top_k_per_group
from pawledger.remarks.clauses import NEGATION, clauses, is_negated
from pawledger.storage.workspace import materialize
from pawledger.vocabulary import OUTCOMES, TRAIT_KEYWORDS

# Words with no topical meaning: "has", "had", "does", "is done", "not", "cannot", "very", "slightly",
# "at all", "much", "severe", "strong", "good", "well", "suspected", "sign", "rather", and three for "while".
STOP_WORDS = "있음 있었음 함 되어 안 못 매우 조금 전혀 많음 심함 강함 좋음 잘함 의심 소견 편 중 채 때".split()

# Endings stripped from stems of two or more syllables: forms of "to be", or a suffix such as "-ness" and a particle.
_SUFFIX_PATTERN = "(?<=[가-힣]{2})(?:함|한|하고|하며|하지|해요|합니다|[심력적]?(?:[은는이을를도과에]|에서)?)$"

_NEGATED_SUFFIX = " 없음"
_THEME_KEYS = ["head", "denied"]

# A word is standalone, like "cpv" in "cpv positive", if at least this share of its occurrences are one-word clauses.
_STANDALONE_SHARE_THRESHOLD = 0.2


def find_themes(
    notices: DataFrame,
    min_share: float = 0.002,
    min_cases: int = 5,
    words_shown: int = 8,
) -> DataFrame:
    """Return one row per theme, named after its head word, with its top words, case count and outcome rates.

    Themes and their non-head words need a minimum support of both `min_cases` and `min_share` of all cases.
    A case counts once for each theme whose head word it mentions. `known_trait` is the first trait whose
    keywords match any of the theme's words; it is null for a negated (`denied`) theme.
    """
    remarks = materialize(_parse_distinct_remarks(notices), "distinct-remarks")
    total_cases = remarks.agg(F.sum("total_cases")).first()[0] or 0
    min_support = max(min_cases, min_share * total_cases)

    word_counts = materialize(_count_theme_words(remarks), "word-usage")
    word = col("word")
    is_head = col("word") == col("head")
    head_scores = word_counts.groupBy(word.alias("name")).agg(
        F.sum(when(is_head, 1).otherwise(-1) * col("uses")).alias("lead")
    )
    mentions = flatten(transform("clauses", _extract_mentions))
    themes = (
        remarks.select(inline(array_distinct(mentions)), *count_columns(OUTCOMES))
        .groupBy(*_THEME_KEYS)
        .agg(*summed_counts(OUTCOMES))
        .filter(col("total_cases") >= min_support)
        .join(head_scores.filter("lead > 0"), col("head") == col("name"), "left_semi")
    )
    return themes.join(
        _describe_themes(
            word_counts.filter(is_head | (col("uses") >= min_support)), words_shown
        ),
        _THEME_KEYS,
    ).select(
        concat("head", when(col("denied"), _NEGATED_SUFFIX).otherwise("")).alias(
            "topic"
        ),
        "denied",
        "top_words",
        "known_trait",
        "total_cases",
        percent("total_cases", lit(total_cases)).alias("case_share"),
        *outcome_rates(OUTCOMES),
    )


def _parse_distinct_remarks(notices: DataFrame) -> DataFrame:
    """Return outcome counts and parsed `clauses` (stemmed `words` and a `denied` flag) for each distinct remark."""

    def parse_clause(clause: Column) -> Column:
        words = F.filter(
            extract_terms(clause),
            lambda word: ~word.isin(STOP_WORDS) & ~word.rlike(f"^(?:{NEGATION})"),
        )
        stems = transform(
            words,
            lambda word: regexp_replace(
                word, f"(?:{NEGATION}).*|{_SUFFIX_PATTERN}", ""
            ),
        )
        return struct(
            array_distinct(stems).alias("words"), is_negated(clause).alias("denied")
        )

    remarks = cases(notices).groupBy("specialmark").agg(*outcome_counts(OUTCOMES))
    distinct_clauses = array_distinct(transform(clauses("specialmark"), parse_clause))
    return remarks.withColumn("clauses", distinct_clauses).drop("specialmark")


def _extract_mentions(clause: Column) -> Column:
    return transform(
        clause["words"],
        lambda word: struct(word.alias("head"), clause["denied"].alias("denied")),
    )


def _count_theme_words(remarks: DataFrame) -> DataFrame:
    """Count word occurrences per theme. A clause's head is its last standalone word, or else its last word."""
    clause_groups = remarks.select(inline("clauses"), "total_cases").groupBy(
        "words", "denied"
    )
    clause_counts = clause_groups.agg(F.sum("total_cases").alias("uses")).withColumn(
        "clause_id", monotonically_increasing_id()
    )
    words = clause_counts.select(
        "*",
        (size("words") == 1).alias("is_alone"),
        posexplode("words").alias("place", "word"),
    )
    words = materialize(words.drop("words"), "clause-words")

    standalone_share = F.sum(col("uses") * col("is_alone").cast("int")) / F.sum("uses")
    standalone_flags = words.groupBy("word").agg(
        (standalone_share >= _STANDALONE_SHARE_THRESHOLD).alias("is_self_contained")
    )
    head_word = F.max(struct("is_self_contained", "place", "word"))["word"]
    clause_heads = (
        join_lookup(words, standalone_flags, ["word"])
        .groupBy("clause_id")
        .agg(head_word.alias("head"))
    )
    return (
        words.join(clause_heads, "clause_id")
        .groupBy(*_THEME_KEYS, "word")
        .agg(F.sum("uses").alias("uses"))
    )


def _describe_themes(word_counts: DataFrame, words_shown: int) -> DataFrame:
    trait_conditions = {
        trait: bool_or(contains_any("word", keywords))
        for trait, keywords in TRAIT_KEYWORDS.items()
    }
    traits = word_counts.groupBy(*_THEME_KEYS).agg(
        when(~col("denied"), first_matching_label(trait_conditions)).alias(
            "known_trait"
        )
    )
    top_words = top_k_per_group(
        word_counts, _THEME_KEYS, [desc("uses"), "word"], words_shown
    )
    ranked = sort_array(collect_list(struct("rank_no", "word")))
    return (
        top_words.groupBy(*_THEME_KEYS)
        .agg(array_join(ranked["word"], ", ").alias("top_words"))
        .join(traits, _THEME_KEYS)
    )
