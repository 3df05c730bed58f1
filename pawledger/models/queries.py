"""Model queries over the tables in a data directory. Fitted models are saved to the output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.models import outcomes
from pawledger.models.forecast import forecast_intake
from pawledger.models.odds import compute_odds_ratios
from pawledger.models.segments import segment_shelters
from pawledger.models.shrinkage import compute_smoothed_rates
from pawledger.models.weights import estimate_weights
from pawledger.sources.tables import read_table, read_tables
from pawledger.storage.workspace import new_output_path


def adoption_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how species, breed, age, sex and neutering each change the odds of adoption."""
    return compute_odds_ratios(read_table(spark, data_dir, "notices"))


def smoothed_shelter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed adoption rates so that shelters of different sizes can be ranked fairly."""
    return compute_smoothed_rates(read_table(spark, data_dir, "notices"))


def shelter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shelters into four segments by their outcome rates."""
    return segment_shelters(read_table(spark, data_dir, "notices"))


def adoption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each animal's adoption probability, so that shelters can promote those least likely to be adopted."""
    return outcomes.adoption_chances(
        read_table(spark, data_dir, "notices"), new_output_path(spark, "adoption-model")
    )


def outcome_from_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the outcome from the remarks alone, as a successor to the rule-based keyword classification."""
    return outcomes.outcomes_from_remarks(
        read_table(spark, data_dir, "notices"), new_output_path(spark, "remark-model")
    )


def days_to_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each animal's length of stay in days, for shelter capacity planning."""
    return outcomes.predict_stay_days(
        read_table(spark, data_dir, "notice_updates"),
        new_output_path(spark, "stay-model"),
    )


def impute_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each animal's weight, to impute unparseable weights and detect data entry errors."""
    return estimate_weights(read_table(spark, data_dir, "notices"))


def intake_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each province's monthly intake for 2025, alongside the actuals."""
    return forecast_intake(
        *read_tables(spark, data_dir, "notices", "jurisdictions", "holiday_periods")
    )
