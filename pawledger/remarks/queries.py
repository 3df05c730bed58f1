"""Remark analysis queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.remarks import words
from pawledger.remarks.rules import apply_rules
from pawledger.remarks.themes import find_themes
from pawledger.sources.tables import read_table, read_tables


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each notice using the configurable keyword rules, in priority order."""
    return apply_rules(*read_tables(spark, data_dir, "notices", "trait_rules"))


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcomes per keyword and keyword pair, which the trait mart's first-match rule hides."""
    return words.outcomes_by_keyword_pair(read_table(spark, data_dir, "notices"))


def negated_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases that the trait mart misclassifies because the keyword is negated in the remark."""
    return words.outcomes_by_negated_trait(read_table(spark, data_dir, "notices"))


def remark_term_lift(
    spark: SparkSession, data_dir: str, min_cases: int = words.MIN_TERM_CASES
) -> DataFrame:
    """Find terms associated with adoption or euthanasia, as candidates for the keyword list."""
    return words.compute_term_lift(read_table(spark, data_dir, "notices"), min_cases)


def remark_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover recurring themes in the remarks, with each theme's top words, case count and outcome rates."""
    return find_themes(read_table(spark, data_dir, "notices"))
