"""Mart definitions: the name, schema, grouping keys and sort order of each mart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pawledger.functions.numbers import format_decimal
from pawledger.marts import measures
from pawledger.storage.outputs import overwrite_parquet
from pawledger.vocabulary import ADOPTION, EUTHANASIA, NATURAL_DEATH, RETURN

TABLE_PREFIX = "hive_"


@dataclass(frozen=True)
class Mart:
    """A mart with typed grouping `keys`, a case count column named by `count`, and string metrics in `figures`.

    `scope` filters the aggregated groups. `needs` is a predicate that every case in those groups satisfies,
    so it can be pushed down to the scan. Rows are sorted by `ranked_by`, an optional SQL expression over
    the unrounded aggregates, and then by the keys.
    """

    name: str
    keys: dict[str, str]
    count: str
    figures: dict[str, Callable[[], Column]]
    scope: Callable[[DataFrame], DataFrame] | None = None
    needs: Callable[[], Column] | None = None
    ranked_by: str | None = None

    @property
    def table_name(self) -> str:
        """The name of the mart's catalog table."""
        return TABLE_PREFIX + self.name

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        columns = {
            **self.keys,
            self.count: "bigint",
            **dict.fromkeys(self.figures, "string"),
        }
        return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())

    def build(self, cleaned: DataFrame, unknown_ages_apart: bool = False) -> DataFrame:
        """Build the mart from the cleaned table, with its published schema and sort order."""
        cases = measures.add_group_labels(
            cleaned.filter(self.needs()) if self.needs else cleaned, unknown_ages_apart
        )
        return self.from_sums(
            cases.groupBy(*self.keys).agg(*measures.base_aggregates())
        )

    def from_sums(self, aggregates: DataFrame) -> DataFrame:
        """Build the mart from `measures.base_aggregates` already grouped by its keys."""
        filtered = self.scope(aggregates) if self.scope else aggregates
        metrics = [
            build_metric().cast("string").alias(name)
            for name, build_metric in self.figures.items()
        ]
        sort_exprs = [expr(self.ranked_by)] if self.ranked_by else []
        return filtered.orderBy(*sort_exprs, *self.keys).select(
            *self.keys, col("total_cases").alias(self.count), *metrics
        )

    def store(self, cleaned: DataFrame, path: str) -> DataFrame:
        """Overwrite the mart's Parquet directory and return the stored rows in sort order."""
        stored = overwrite_parquet(self.build(cleaned), path)
        preserves_order = len(stored.inputFiles()) == stored.rdd.getNumPartitions() == 1
        return (
            stored
            if preserves_order
            else stored.orderBy("_metadata.file_name", "_metadata.row_index")
        )


REGION_STATS = Mart(
    "region_stats",
    keys={"orgnm": "string"},
    count="total_cases",
    figures={
        "adoption_rate": lambda: measures.outcome_rate(ADOPTION),
        "euthanasia_rate": lambda: measures.outcome_rate(EUTHANASIA),
        "return_owner_rate": lambda: measures.outcome_rate(RETURN),
        "euthanasia_to_natural_ratio": lambda: format_decimal(
            measures.outcome_ratio(EUTHANASIA, NATURAL_DEATH)
        ),
    },
    ranked_by="-total_cases",
)

REGION_HEATMAP = Mart(
    "region_heatmap",
    keys={"orgnm": "string", "happenmonth": "string"},
    count="case_count",
    figures={},
    scope=measures.in_busiest_regions,
)

KIND_STATS = Mart(
    "kind_stats",
    keys={"upkindnm": "string", "is_mixed": "string", "age_group": "string"},
    count="total_cases",
    figures={
        "avg_weight": lambda: format_decimal(measures.mean_weight()),
        "avg_stay_days": measures.mean_period,
        "adoption_rate": lambda: measures.outcome_rate(ADOPTION),
        "euthanasia_rate": lambda: measures.outcome_rate(EUTHANASIA),
        "natural_death_rate": lambda: measures.outcome_rate(NATURAL_DEATH),
    },
)

KEYWORD_STATS = Mart(
    "keyword_stats",
    keys={"detailed_trait": "string"},
    count="total_cases",
    figures={
        "avg_stay_days": measures.mean_period,
        "adoption_rate": lambda: measures.outcome_rate(ADOPTION),
        "euthanasia_probability": lambda: measures.outcome_rate(EUTHANASIA),
    },
    ranked_by="period_days / total_cases",
)

TIMELINE_STATS = Mart(
    "timeline_stats",
    keys={"stay_days": "int", "status_group": "string"},
    count="animal_count",
    figures={},
    scope=measures.decided,
    needs=measures.is_decided,
)

LEGAL_ZONE_STATS = Mart(
    "legal_zone_stats",
    keys={"legal_period_zone": "string"},
    count="zone_total_cases",
    figures={
        "zone_adoption_rate": lambda: measures.outcome_rate(ADOPTION),
        "zone_euthanasia_rate": lambda: measures.outcome_rate(EUTHANASIA),
    },
)

MARTS = (
    REGION_STATS,
    REGION_HEATMAP,
    KIND_STATS,
    KEYWORD_STATS,
    TIMELINE_STATS,
    LEGAL_ZONE_STATS,
)
