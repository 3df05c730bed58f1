"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each node
is relabelled with the highest-ranked node among itself and its neighbours, and self-loops are dropped.
Here nodes are ranked by degree, so a hub merges with all its neighbours in one iteration. Ties are broken
by a hash reseeded per iteration, which shrinks even a long chain by a constant factor on average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from pawledger.operators.joins import join_lookup
from pawledger.storage.workspace import materialize, materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph, given as a two-column edge list.

    Returns `node`, `component` (its smallest node) and `component_size` for every node that has
    an edge to another node. Each iteration is materialized in the workspace, so both sides of the
    joins are plain tables and adaptive execution can split the skewed partition of a high-degree node.
    """
    labels = materialize_result(
        edges.sparkSession,
        lambda: _contract_graph(edges.toDF("a", "b")),
        "component-names",
    )
    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_lookup(labels, components, ["name"]).drop("name")


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Contract the graph until no edges remain, then compose the label mappings in reverse order."""
    remaining_edges = _materialize_edges(edges)
    label_mappings = []
    while not label_mappings or not remaining_edges.isEmpty():
        labels = materialize(
            _select_representatives(remaining_edges, len(label_mappings)),
            "component-names",
        )
        label_mappings.append(labels)
        remaining_edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(remaining_edges, "a", labels), "b", labels)
        )

    labels = label_mappings.pop()
    for previous_labels in reversed(label_mappings):
        labels = _relabel_nodes(previous_labels, "name", labels)
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    undirected = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    return materialize(undirected, "component-edges")


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    adjacency = edges.select(stack(lit(2), "a", "b", "b", "a").alias("node", "name"))
    degrees = adjacency.groupBy("name").agg(count("*").alias("degree"))
    candidates = join_lookup(adjacency, degrees, ["name"]).unionByName(
        degrees.withColumn("node", col("name"))
    )
    rank = struct("degree", xxhash64(lit(iteration), "name"), "name")
    return candidates.groupBy("node").agg(F.max(rank)["name"].alias("name"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.select(col("node").alias(column), col("name").alias("_new")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")
