"""Score text quality with a sparse rule ensemble (RuleFit).

Based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008). Shallow trees are trained
on text statistics, and the path to each node becomes a rule. Lasso logistic regression selects and
weights a small subset of the rules. The resulting model is interpretable and compiles to a Spark
column expression, so scoring needs neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from pawledger.llm.columns import (
    pack_columns,
    with_pushdown_barrier,
    sanitize_text,
    unpack_columns,
)
from pawledger.storage.workspace import materialize

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7

# Long texts naturally repeat words, so repetition is measured within windows of this many words or lines.
_WINDOW = 100

_SEED = 7
_TREE_SPLIT_PATTERN = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


class Condition(NamedTuple):
    """A threshold test: `statistic > limit` if `above`, otherwise `statistic <= limit`."""

    statistic: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log-odds of good quality as the intercept plus the weights of the matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, statistics: Column) -> Column:
        """Compile the rules into one probability expression over a struct of statistics."""
        terms = [
            when(_matches_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.rules
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        """Deserialize a model from the output of `to_json`."""
        payload = json.loads(text)
        rules = tuple(
            (tuple(Condition(*fields) for fields in rule), weight)
            for rule, weight in payload["rules"]
        )
        return cls(payload["intercept"], rules)

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 16,
    depth: int = 4,
    penalty: float = 2e-3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Train a rule ensemble on a deterministic sample of up to `max_rows` documents labelled 0 or 1.

    Features use only the text. Other labels and null ids are ignored, identical labels are deduplicated, and
    conflicting labels are both kept. If either class is missing, the model predicts the smoothed class prior.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    valid_labels = (
        valid_labels.filter(col("label").isin(0, 1))
        .join(texts.select("id").distinct(), "id")
        .distinct()
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("id"), "label").limit(max_rows)
    )
    stats_df = _with_statistics(
        texts.join(sampled_labels, "id"), "text", struct("id", "label")
    ).select("row.*", "statistics")
    # A single sorted partition makes the model independent of how the corpus is partitioned.
    sample = (
        materialize(stats_df, "quality-sample")
        .orderBy(xxhash64("id"), "label", "statistics")
        .limit(max_rows)
    )
    sample = materialize(sample, "quality-sample").coalesce(1)

    num_rows, num_positive = sample.agg(count("*"), count_if(col("label") == 1)).first()
    rules = _generate_rules(sample, trees, depth) if 0 < num_positive < num_rows else []
    if not rules:
        return RuleEnsemble(
            math.log((num_positive + 1) / (num_rows - num_positive + 1))
        )
    rule_features = array(
        *(_matches_rule(rule, col("statistics")) for rule in rules)
    ).cast("array<double>")
    # Materialize to keep the rule expressions out of the plan that every iteration sends to its tasks.
    training_df = materialize(
        sample.select("label", rule_features.alias("holding")), "quality-rules"
    ).coalesce(1)
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, maxIter=80, tol=1e-5
    )
    model = lasso.fit(
        training_df.select("label", array_to_vector("holding").alias("features"))
    )
    weighted_rules = [
        (rule, weight)
        for rule, weight in zip(rules, model.coefficients.toArray().tolist())
        if weight
    ]
    return RuleEnsemble(
        model.intercept, tuple(sorted(weighted_rules, key=lambda entry: -abs(entry[1])))
    )


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    threshold: float = THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0) to every row.

    Null and empty texts are scored normally, with all statistics equal to 0.
    """
    passthrough_df = docs.drop("score", "predicted")
    scored = _with_score(docs, passthrough_df, model, text_column)
    return scored.select(
        *unpack_columns("row", passthrough_df),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_low_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    threshold: float = THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all input columns."""
    return (
        _with_score(docs, docs, model, text_column)
        .filter(col("score") >= threshold)
        .select(unpack_columns("row", docs))
    )


def _with_score(
    docs: DataFrame, passthrough_df: DataFrame, model: RuleEnsemble, text_column: str
) -> DataFrame:
    stats_df = _with_statistics(docs, text_column, pack_columns(passthrough_df))
    return stats_df.withColumn("score", model.probability(col("statistics")))


def _with_statistics(docs: DataFrame, text_column: str, row: Column) -> DataFrame:
    """Select `row` and `statistics`, a struct of language-agnostic features computed over the full text."""
    text, words, lines, special_chars = (
        col(name) for name in ("text", "words", "lines", "marks")
    )
    tokenized_df = docs.select(
        row.alias("row"), sanitize_text(text_column).alias("text")
    ).withColumns(
        {
            "words": array_remove(split(text, r"\s+"), ""),
            "lines": array_remove(split(text, "\n"), ""),
            # This strips most ordinary prose, which makes counting special characters cheap.
            "marks": regexp_replace(text, r"[a-z \p{Ll}\p{Lo}\p{M}\s]+", ""),
            "characters": length(text),
        }
    )

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def char_ratio(pattern: str) -> Column:
        return ratio(
            length(special_chars) - length(regexp_replace(special_chars, pattern, "")),
            col("characters"),
        )

    def duplicate_ratio(items: Column) -> Column:
        def add_distinct(total: Column, start: Column) -> Column:
            return total + size(array_distinct(F.slice(items, start + 1, _WINDOW)))

        distinct_count = aggregate(
            sequence(lit(0), size(items), lit(_WINDOW)), lit(0), add_distinct
        )
        return ratio(size(items) - distinct_count, size(items))

    consecutive_duplicates = F.filter(
        words, lambda word, index: word == get(words, index + 1)
    )
    statistics = {
        "words": size(words),
        "characters_per_word": ratio(col("characters"), size(words)),
        "words_per_line": ratio(size(words), size(lines)),
        "capitals": char_ratio(r"\p{Lu}+"),
        "digits": char_ratio(r"\p{N}+"),
        "stops_and_commas": char_ratio("[.,]+"),
        "exclamations": char_ratio("[!?]+"),
        "symbols": char_ratio(r"""[^\p{L}\p{N}.,!?:;'"()-]+"""),
        "repeated_words": duplicate_ratio(words),
        "echoed_words": ratio(size(consecutive_duplicates), size(words)),
        "repeated_lines": duplicate_ratio(lines),
    }
    stats_struct = struct(
        *(value.cast("double").alias(name) for name, value in statistics.items())
    )
    return tokenized_df.select(
        "row", with_pushdown_barrier(stats_struct).alias("statistics")
    )


def _generate_rules(sample: DataFrame, trees: int, depth: int) -> list[Rule]:
    feature_names = sample.schema["statistics"].dataType.names
    features = array_to_vector(
        array(*(col("statistics")[name] for name in feature_names))
    )
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=3,
        seed=_SEED,
    )
    model = forest.fit(sample.select("label", features.alias("features")))
    return sorted(
        {
            rule
            for tree in model.trees
            for rule in _parse_tree_rules(tree.toDebugString, feature_names)
        }
    )


def _parse_tree_rules(debug_string: str, feature_names: list[str]) -> Iterator[Rule]:
    """Yield one rule per tree node, inferring depth from indentation. Tighter thresholds replace earlier, looser ones."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _TREE_SPLIT_PATTERN.findall(
        debug_string
    ):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature)], comparison == ">", float(threshold)
        )
        yield tuple(
            sorted(
                {
                    (condition.statistic, condition.above): condition
                    for condition in path.values()
                }.values()
            )
        )


def _matches_rule(rule: Rule, statistics: Column) -> Column:
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(operator.and_, predicates)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree, since Spark is slow to analyse a long chain of additions."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
