"""Fit, save and apply a regularised linear model over arrays of tokens."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, explode, isnotnull

# Hash buckets per distinct token, enough to keep collisions rare. The widest model takes 8 MB per class.
_SLOTS_PER_TOKEN = 4
_MIN_HASH_WIDTH = 2**13
_MAX_HASH_WIDTH = 2**20


@dataclass(frozen=True)
class TokenModel:
    """A linear model specification for rows with `tokens` and `label` columns.

    Tokens are hashed into `hash_width` features, sized from the data by default. `penalty` is the
    ridge penalty before division by the row count, so regularisation weakens as the data grows. With
    no training data, the saved model adds only a `prediction` column of 0.
    """

    learner: type[Estimator]
    penalty: float
    options: dict[str, Any] = field(default_factory=dict)
    hash_width: int | None = None

    def fit(self, examples: DataFrame, path: str) -> None:
        """Train on the labelled rows and save the model to `path`, which must not already exist."""
        train_df = examples.filter(isnotnull("label"))
        row_count = train_df.count()
        if row_count:
            num_features = self.hash_width or _choose_hash_width(train_df)
            hasher = HashingTF(
                inputCol="tokens",
                outputCol="features",
                binary=True,
                numFeatures=num_features,
            )
            stages = [
                hasher,
                self.learner(
                    regParam=self.penalty / row_count,
                    standardization=False,
                    **self.options,
                ),
            ]
        else:
            stages = [
                SQLTransformer(statement="SELECT *, 0d AS prediction FROM __THIS__")
            ]
        Pipeline(stages=stages).fit(train_df).save(path)


def apply_stored_model(df: DataFrame, path: str) -> DataFrame:
    """Load the model at `path` and append its output columns to a DataFrame with a `tokens` column."""
    return PipelineModel.load(path).transform(df)


def _choose_hash_width(train_df: DataFrame) -> int:
    vocab_size = (
        train_df.select(explode("tokens").alias("token"))
        .agg(approx_count_distinct("token"))
        .first()[0]
    )
    return min(
        max(1 << (vocab_size * _SLOTS_PER_TOKEN).bit_length(), _MIN_HASH_WIDTH),
        _MAX_HASH_WIDTH,
    )
