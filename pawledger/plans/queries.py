"""Run the full pipeline on the CSV files in a data folder and write the results to the output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.marts.publishing import unpivot_marts
from pawledger.plans.runs import run_from_texts
from pawledger.sources.tables import read_repartitioned
from pawledger.storage.workspace import new_output_path


def run_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and clean the CSV files, publish all six marts, and list every published metric."""
    return unpivot_marts(
        run_from_texts(
            read_repartitioned(spark, data_dir, "csv_files"),
            new_output_path(spark, "run"),
        )
    )
