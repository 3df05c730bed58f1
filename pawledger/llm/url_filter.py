"""Allow or block URLs using rules, falling back to logistic regression on character n-grams.

Everything runs in the JVM as one projection, so filtering needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from pawledger.llm.columns import pack_columns, unpack_columns
from pawledger.storage.workspace import materialize, new_scratch_path, scratch_scope

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
NUM_HASH_FEATURES = 1 << 17
MAX_TRAINING_ROWS = 50_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a lowercase `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.net/en/`."""
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) with A-Z lowercased; empty if there is none."""
    return translate(_extract(url, "://([^/?#]*)"), _UPPER, _UPPER.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if there is no `://`."""
    return _extract(url, "://[^/?#]*([^?#]*)")


def train_url_model(
    labelled_urls: DataFrame,
    *,
    num_features: int = NUM_HASH_FEATURES,
    max_rows: int = MAX_TRAINING_ROWS,
    reg_param: float = 1e-3,
) -> LogisticRegressionModel | None:
    """Train the model on a DataFrame of `url` and boolean `blocked`, deterministically sampled to at most `max_rows`.

    Rows with a null label are ignored. Returns None if there are no labelled rows.
    """
    labelled_urls = labelled_urls.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna(subset="label")
    sample = materialize(
        labelled_urls.orderBy(xxhash64("url"), "label").limit(max_rows), "url-sample"
    ).coalesce(1)
    if sample.isEmpty():
        return None
    parsed_urls = sample.select("label", *_host_and_path("url"))
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    )
    # Save and reload the model to drop its training summary, which references the session and cannot be sent to tasks.
    with scratch_scope():
        model_path = new_scratch_path(labelled_urls.sparkSession, "url-model")
        estimator.fit(_with_features(parsed_urls, num_features)).save(model_path)
        return LogisticRegressionModel.load(model_path)


def judge_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` (the predicted probability) to every row.

    The longest matching rule takes precedence; ties go to the longer host, then to block rules. If no rule
    matches, a URL is blocked when its score is at least `threshold`. A null or malformed URL has an empty host
    and path and gets the model's prior. If `model` is None, every score is 0.
    """
    passthrough = pages.drop("host", "path", "rule", "verdict", "block_score")
    parsed_urls = pages.select(
        pack_columns(passthrough).alias("row"), *_host_and_path(url_column)
    )
    if model is None:
        scored = parsed_urls.withColumn("block_score", lit(0.0))
    else:
        predictions = model.transform(_with_features(parsed_urls, model.numFeatures))
        scored = predictions.withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("fitting", _longest_matching_rule(rules)).select(
        *unpack_columns("row", passthrough),
        "host",
        "path",
        col("fitting.rule").alias("rule"),
        coalesce("fitting.verdict", model_verdict).alias("verdict"),
        "block_score",
    )


def _host_and_path(url_column: str) -> list[Column]:
    return [
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
    ]


def _extract(url: Column | str, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def _with_features(parsed_urls: DataFrame, num_features: int) -> DataFrame:
    """Add hashed n-gram features, prefixed by URL component so that host and path n-grams get separate weights."""

    def extract_ngrams(component: str, size: int) -> Column:
        padded = concat(lit("^"), lower(component), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."))
        return transform(ngrams, lambda ngram: concat(lit(f"{component}:"), ngram))

    all_ngrams = concat(
        *(
            extract_ngrams(component, size)
            for component in ("host", "path")
            for size in NGRAM_SIZES
        )
    )
    hasher = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(parsed_urls.withColumn("grams", all_ngrams))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
    return best_match
