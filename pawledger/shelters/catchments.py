"""Group jurisdictions that share shelters into catchments for joint intake and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from pawledger.operators.components import connected_components
from pawledger.schema import NOTICE_KEY
from pawledger.storage.workspace import materialize

MIN_ANIMALS = 5


def group_by_shared_shelters(
    notices: DataFrame, min_animals: int = MIN_ANIMALS
) -> DataFrame:
    """Assign each jurisdiction to a catchment: its connected component in the graph of shared shelters.

    A jurisdiction is linked to a shelter that has taken in at least `min_animals` of its animals.
    """
    region_shelter_pairs = (
        notices.dropna(subset=[NOTICE_KEY, "orgnm", "careregno"])
        .groupBy("orgnm", "careregno")
        .agg((count_distinct(NOTICE_KEY) >= min_animals).alias("is_used"))
    )
    # A shelter's host is its first linked jurisdiction by name. The others get an edge to it, and only it counts the shelter.
    host = F.min("orgnm").over(Window.partitionBy("careregno", "is_used"))
    edges = materialize(
        region_shelter_pairs.withColumn("host", when(col("is_used"), host))
        .groupBy("orgnm", "host")
        .count(),
        "shelter-hosts",
    )
    components = connected_components(edges.select("orgnm", "host")).withColumnRenamed(
        "node", "orgnm"
    )
    members = (
        edges.groupBy("orgnm")
        .agg(
            F.sum(when(col("host") == col("orgnm"), col("count")).otherwise(0)).alias(
                "hosted"
            )
        )
        .join(components, "orgnm", "left")
        .withColumn("catchment_id", coalesce("component", "orgnm"))
    )
    catchment_window = Window.partitionBy("catchment_id")
    return members.select(
        "orgnm",
        "catchment_id",
        count("*").over(catchment_window).alias("jurisdiction_count"),
        F.sum("hosted").over(catchment_window).alias("shelter_count"),
    )
