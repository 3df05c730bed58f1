"""Queries that replay the streaming jobs over a data directory and write results to the output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.sources.tables import table_path
from pawledger.storage.workspace import new_output_path
from pawledger.streaming.alerts import RETURN_WINDOW_DAYS
from pawledger.streaming.jobs import JOBS
from pawledger.streaming.replay import replay


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API pages incrementally and deduplicate notices, keeping the first record of each."""
    return _replay_job("page_ingest", spark, data_dir)


def stream_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw CSV files as they arrive, and account for every record."""
    return _replay_job("clean_files", spark, data_dir)


def stream_collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the collector for timeouts, errors and declining record yield in hourly windows."""
    return _replay_job("collector_health", spark, data_dir)


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily intake counts per jurisdiction, ignoring duplicate deliveries."""
    return _replay_job("daily_intake", spark, data_dir)


def stream_weekly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track adoption and euthanasia per province over a one-week sliding window."""
    return _replay_job("weekly_outcomes", spark, data_dir)


def stream_shelter_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each shelter's current occupancy against its capacity."""
    return _replay_job("shelter_census", spark, data_dir)


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each animal that has no outcome 20 days after its notice first appeared."""
    return _replay_job("overdue_alerts", spark, data_dir)


def stream_failed_adoptions(
    spark: SparkSession, data_dir: str, days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Join adoptions to later updates that show the animal back in care within 30 days."""
    return _replay_job("failed_adoptions", spark, data_dir, days=days)


def _replay_job(
    job_name: str, spark: SparkSession, data_dir: str, **job_options: int
) -> DataFrame:
    job = JOBS[job_name](
        spark, new_output_path(spark, job_name), data_dir, **job_options
    )
    return replay(job, table_path(data_dir, job.source_table))
