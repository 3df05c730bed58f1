"""Predict a case's outcome and length of stay at intake."""

from __future__ import annotations

import json
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    year,
)

from pawledger.cleaning.backfill import backfilled_columns
from pawledger.feed.versions import version_order_struct, is_valid_version
from pawledger.functions.columns import with_pushdown_barrier
from pawledger.functions.dates import utc_date
from pawledger.functions.notice import has_valid_period, stay_days
from pawledger.functions.outcomes import has_outcome, is_closed, outcome_label
from pawledger.functions.text import extract_terms
from pawledger.models.features import (
    FIRST_SCORED_YEAR,
    intake_tokens,
    unambiguous_notices,
)
from pawledger.models.token_model import TokenModel, apply_stored_model
from pawledger.schema import CONTACT_COLUMNS, NOTICE_COLUMNS, NOTICE_KEY
from pawledger.storage.files import Folder
from pawledger.storage.workspace import materialize
from pawledger.vocabulary import ADOPTION, OTHER_OUTCOME, OUTCOMES

log = logging.getLogger(__name__)

_LABELS = [*(outcome.label for outcome in OUTCOMES), OTHER_OUTCOME]
_MAX_PERIOD_DAYS = 31
_PROBABILITY_BINS = 10_000

_ADOPTION_MODEL = TokenModel(
    LogisticRegression, penalty=8, options={"family": "binomial", "maxIter": 20}
)
_OUTCOME_MODEL = TokenModel(
    LogisticRegression, penalty=20, options={"family": "multinomial", "maxIter": 15}
)
_SQRT_DAYS_MODEL = TokenModel(
    LinearRegression, penalty=40, options={"solver": "l-bfgs", "maxIter": 25}
)


def adoption_chances(
    notices: DataFrame, model_path: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict adoption probabilities from `first_scored_year` onwards, training on earlier years' closed notices.

    `adopted` is the actual outcome, or null while the case is open. With no training data, every probability
    is 0.5. Metrics from `evaluate_adoption_predictions` are logged and saved with the model in `quality.json`.
    """
    adopted = when(is_closed(), has_outcome(ADOPTION))
    examples = unambiguous_notices(notices).select(
        NOTICE_KEY,
        "year",
        adopted.alias("adopted"),
        adopted.cast("double").alias("label"),
        intake_tokens().alias("tokens"),
    )
    scored = _train_and_score(_ADOPTION_MODEL, examples, model_path, first_scored_year)
    probability = (
        get(vector_to_array("probability"), 1)
        if "probability" in scored.columns
        else lit(0.5)
    )
    predictions = materialize(
        scored.select(NOTICE_KEY, "adopted", probability.alias("adoption_chance")),
        "adoption-chances",
    )
    metrics_json = json.dumps(
        {
            "first_scored_year": first_scored_year,
            **evaluate_adoption_predictions(predictions).first().asDict(),
        }
    )
    Folder(notices.sparkSession, model_path).add_text("quality.json", metrics_json)
    log.info("adoption model: %s", metrics_json)
    return predictions


def evaluate_adoption_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the count, ROC AUC and Brier score of the closed cases in `adoption_chances` output.

    AUC is computed from a 10,000-bin histogram of the probabilities to avoid sorting the cases.
    """
    error = col("adoption_chance") - col("adopted").cast("double")
    histogram = (
        predictions.filter(isnotnull("adopted"))
        .groupBy(floor(col("adoption_chance") * _PROBABILITY_BINS).alias("step"))
        .agg(
            count("*").alias("cases"),
            count_if("adopted").alias("hits"),
            F.sum(error * error).alias("squares"),
        )
    )
    negatives = col("cases") - col("hits")
    concordant_pairs = F.sum(col("hits") * col("misses_below"))
    return histogram.withColumn(
        "misses_below", F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    ).agg(
        coalesce(F.sum("cases"), lit(0)).alias("closed_cases"),
        try_divide(concordant_pairs, F.sum("hits") * 1.0 * F.sum(negatives)).alias(
            "roc_area"
        ),
        (F.sum("squares") / F.sum("cases")).alias("brier_score"),
    )


def outcomes_from_remarks(
    notices: DataFrame, model_path: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return the actual outcome and the one predicted from the remark, for closed notices in the scoring period."""
    labels = lit(_LABELS)
    examples = (
        unambiguous_notices(notices)
        .filter(is_closed())
        .select(
            NOTICE_KEY,
            "year",
            outcome_label().alias("outcome"),
            extract_terms("specialmark").alias("tokens"),
        )
        .withColumn("label", array_position(labels, col("outcome")) - 1.0)
    )
    predicted_label = get(labels, col("prediction").cast("int"))
    scored = _train_and_score(_OUTCOME_MODEL, examples, model_path, first_scored_year)
    return scored.select(
        NOTICE_KEY, "outcome", predicted_label.alias("predicted_outcome")
    )


def predict_stay_days(
    updates: DataFrame, model_path: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict how many days each notice in the scoring period will stay open, using only its first version.

    Length of stay is skewed, so the model is trained on its square root. Squaring the prediction
    gives a typical stay rather than a mean inflated by a few very long ones.
    """
    predictors = [
        name for name in NOTICE_COLUMNS if name not in (NOTICE_KEY, *CONTACT_COLUMNS)
    ]
    period = when(has_valid_period(), least(stay_days(), lit(_MAX_PERIOD_DAYS)))
    first_versions = (
        updates.filter(is_valid_version())
        .groupBy(NOTICE_KEY)
        .agg(
            F.min(version_order_struct(*predictors)).alias("opening"),
            F.min(when(is_closed(), col("changed_at"))).alias("closed_at"),
        )
        .select(NOTICE_KEY, "opening.*", "closed_at")
        .filter(~is_closed())
        .withColumns(backfilled_columns())
        .select("*", with_pushdown_barrier(period.alias("period")))
    )
    examples = first_versions.select(
        NOTICE_KEY,
        year(utc_date("changed_at")).alias("year"),
        datediff(utc_date("closed_at"), utc_date("changed_at")).alias("actual_days"),
        intake_tokens(announced_period=col("period")).alias("tokens"),
    ).withColumn("label", sqrt("actual_days"))
    scored = _train_and_score(_SQRT_DAYS_MODEL, examples, model_path, first_scored_year)
    return scored.select(
        NOTICE_KEY,
        "actual_days",
        (greatest("prediction", lit(0.0)) ** 2).alias("predicted_days"),
    )


def _train_and_score(
    model: TokenModel, examples: DataFrame, path: str, first_scored_year: int
) -> DataFrame:
    materialized = materialize(examples, "model-examples")
    model.fit(materialized.filter(col("year") < first_scored_year), path)
    return apply_stored_model(
        materialized.filter(col("year") >= first_scored_year), path
    )
