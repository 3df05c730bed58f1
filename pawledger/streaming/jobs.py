"""Registry of streaming job factories by name. Each factory loads the lookup tables its job needs."""

from __future__ import annotations

from collections.abc import Callable

from pawledger.sources.tables import read_tables
from pawledger.streaming import upkeep
from pawledger.streaming.alerts import FailedAdoptions, OverdueAlerts
from pawledger.streaming.base import StreamJob
from pawledger.streaming.counts import DailyIntake, ShelterCensus, WeeklyOutcomes
from pawledger.streaming.landing import CollectorHealth, FileCleaning, PageIngest

# Takes the session, the job's storage path, the data directory, and the job's limits as keyword arguments.
JobFactory = Callable[..., StreamJob]


def _make_job_factory(job: Callable[..., StreamJob], *lookups: str) -> JobFactory:
    return lambda spark, path, data_dir, **kwargs: job(
        spark, path, *read_tables(spark, data_dir, *lookups), **kwargs
    )


JOBS: dict[str, JobFactory] = {
    "page_ingest": _make_job_factory(PageIngest),
    "clean_files": _make_job_factory(FileCleaning),
    "collector_health": _make_job_factory(CollectorHealth),
    "daily_intake": _make_job_factory(DailyIntake),
    "weekly_outcomes": _make_job_factory(WeeklyOutcomes, "jurisdictions"),
    "shelter_census": _make_job_factory(ShelterCensus, "shelters"),
    "overdue_alerts": _make_job_factory(OverdueAlerts),
    "failed_adoptions": _make_job_factory(FailedAdoptions),
    "latest_notices": _make_job_factory(upkeep.latest_notices, "notices"),
    "state_history": _make_job_factory(upkeep.state_history),
    "region_counts": _make_job_factory(upkeep.region_counts),
}
