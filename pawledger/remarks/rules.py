"""Classify notices using a configurable table of keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    get,
    lit,
    regexp_extract_all,
    size,
    substring,
    when,
)

from pawledger.functions.text import all_non_empty
from pawledger.operators.dedup import first_per_key
from pawledger.operators.joins import join_lookup
from pawledger.schema import NOTICE_KEY
from pawledger.storage.workspace import materialize
from pawledger.vocabulary import NO_TRAIT

MAX_INLINE_RULES = 200

_PRECEDENCE = ("priority", "rule_id")
_PREFIX_LENGTH = 3


def apply_rules(
    notices: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Return one row per notice with the first rule that matches its remark and the number of matching rules.

    Keywords match as literal substrings. Rules are ordered by ascending priority, then rule ID. Small rule sets
    are inlined as one expression to avoid a shuffle; larger ones use a join, with the same result.
    """
    valid_rules = rules.filter(all_non_empty("keyword"))
    rule_rows = valid_rules.orderBy(*_PRECEDENCE).limit(max_inline_rules + 1).collect()
    matched = (
        _match_inline(notices, rule_rows)
        if 0 < len(rule_rows) <= max_inline_rules
        else _match_by_join(notices, valid_rules)
    )
    return matched.select(
        NOTICE_KEY,
        coalesce("trait", lit(NO_TRAIT)).alias("trait"),
        col("rule_id").cast("bigint"),
        coalesce("matched_rules", lit(0)).cast("int").alias("matched_rules"),
    )


def _match_inline(notices: DataFrame, rules: list[Row]) -> DataFrame:
    remark = col("specialmark")
    match_indices = array(
        *(
            when(remark.contains(rule.keyword), index).otherwise(-1)
            for index, rule in enumerate(rules)
        )
    )
    first_match_index = get("matches", 0)
    return notices.withColumn("matches", array_remove(match_indices, -1)).withColumns(
        {
            "trait": get(lit([rule.trait for rule in rules]), first_match_index),
            "rule_id": get(lit([rule.rule_id for rule in rules]), first_match_index),
            "matched_rules": size("matches"),
        }
    )


def _match_by_join(notices: DataFrame, rules: DataFrame) -> DataFrame:
    """Match distinct remarks to rules, joining character n-grams to keyword prefixes to limit the candidates."""
    remarks = (
        notices.filter(all_non_empty("specialmark")).select("specialmark").distinct()
    )
    lengths = range(1, _PREFIX_LENGTH + 1)
    ngrams = [
        regexp_extract_all("specialmark", lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in lengths
    ]
    matches = (
        remarks.withColumn("anchor", explode(array_distinct(concat(*ngrams))))
        .join(
            rules.withColumn("anchor", substring("keyword", 1, _PREFIX_LENGTH)),
            "anchor",
        )
        .filter(contains("specialmark", "keyword"))
        .select("specialmark", *_PRECEDENCE, "trait")
    )
    first_matches = first_per_key(
        matches, ["specialmark"], _PRECEDENCE, matched_rules=count("*")
    )
    return join_lookup(
        notices, materialize(first_matches, "winning-rules"), ["specialmark"], "left"
    )
