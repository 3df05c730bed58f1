"""Cluster shelters by their outcome rates for peer comparison."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, isnotnull, lit

from pawledger.cleaning.clean import cases
from pawledger.functions.outcomes import outcome_counts, outcome_rates
from pawledger.session import run_concurrently
from pawledger.storage.workspace import materialize
from pawledger.vocabulary import OUTCOMES

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_shelters(
    notices: DataFrame, num_segments: int = 4, min_cases: int = 20
) -> DataFrame:
    """Return the four outcome rates and the k-means `segment` of each shelter with at least `min_cases` cases.

    Segments are numbered from 1 in descending order of adoption rate.
    """
    shelters = materialize(
        cases(notices)
        .filter(isnotnull("careregno"))
        .groupBy("careregno")
        .agg(*outcome_counts(OUTCOMES))
        .filter(col("total_cases") >= min_cases)
        .select("careregno", "total_cases", *outcome_rates(OUTCOMES)),
        "shelter-rates",
    )
    rate_columns = [outcome.rate_column for outcome in OUTCOMES]
    # Spark's k-means fails if k exceeds the number of distinct points.
    num_segments = shelters.select(*rate_columns).distinct().limit(num_segments).count()
    if num_segments < 2:
        return shelters.withColumn("segment", lit(1))
    points = shelters.withColumn("features", array_to_vector(array(*rate_columns)))
    candidates = run_concurrently(
        notices.sparkSession,
        *(partial(KMeans(k=num_segments, seed=seed).fit, points) for seed in _SEEDS),
    )
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) + 1 for centroid in centroids
    ]
    segment = get(lit(segment_ids), col("prediction"))
    return model.transform(points).select(*shelters.columns, segment.alias("segment"))
