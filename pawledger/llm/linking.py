"""Shared helpers for similarity joins: bounded-size comparison tiles and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pawledger.llm.salting import join_salted
from pawledger.operators.components import connected_components
from pawledger.storage.workspace import materialize

_BLOCK_COUNT_COLUMNS = ["host_blocks", "guest_blocks"]


def num_blocks(weight: Column, block_weight: int) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold a group's rows."""
    return ceil(F.sum(weight) / block_weight)


def assign_block(key: str, block_count: Column | str) -> Column:
    """Hash-partition rows into blocks by key alone, so the assignment is deterministic across task retries."""
    return pmod(xxhash64(key), block_count)


def assign_tiles(rows: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles so that each pair of a build row and a probe row in a group shares exactly one tile.

    `rows` has `place` (the group), `key`, `weight` and `is_guest` (true for the probe side). Each side is
    split into blocks of about `block_weight`, and each pair of blocks is a tile, so tile size stays bounded.
    Returns each row once per assigned tile, with `tile` added. Groups missing either side are dropped.
    """
    is_probe = col("is_guest")
    grids = rows.groupBy("place").agg(
        num_blocks(when(~is_probe, col("weight")), block_weight).alias("host_blocks"),
        num_blocks(when(is_probe, col("weight")), block_weight).alias("guest_blocks"),
        count("*").alias("attending"),
    )

    def explode_blocks(count_column: str, is_own_side: Column) -> Column:
        all_blocks = sequence(lit(0), col(count_column) - 1)
        return explode(
            when(is_own_side, array(assign_block("key", count_column))).otherwise(
                all_blocks
            )
        )

    return (
        join_salted(
            rows,
            materialize(grids.fillna(0, _BLOCK_COUNT_COLUMNS), "tile-grids"),
            ["place"],
            load=col("attending"),
        )
        .filter(least(*_BLOCK_COUNT_COLUMNS) > 0)
        .withColumn("host_block", explode_blocks("host_blocks", ~is_probe))
        .withColumn("guest_block", explode_blocks("guest_blocks", is_probe))
        .select(
            *rows.columns, struct("place", "host_block", "guest_block").alias("tile")
        )
    )


def tile_roots(adjacency: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the smallest key in each row's connected component, given a symmetric adjacency matrix.

    One edge from each row to its root is then enough to preserve the tile's connectivity.
    """
    roots = keys.copy()
    unvisited = adjacency.any(axis=1)
    for source in np.argsort(keys):
        frontier = [source] if unvisited[source] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = keys[source], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label nodes (`key`, `id`) with their component's smallest key (`leader`) and that key's id (`component_id`)."""
    components = connected_components(edges).withColumnsRenamed(
        {"node": "key", "component": "leader"}
    )
    components = materialize(components.select("key", "leader"), "leaders")
    root_ids = nodes.select(col("key").alias("leader"), col("id").alias("component_id"))
    labelled_nodes = nodes.join(
        join_salted(components, root_ids, ["leader"]), "key", "left"
    )
    component_id = when(isnull("leader"), col("id")).otherwise(col("component_id"))
    labelled_nodes = labelled_nodes.withColumns(
        {"component_id": component_id, "leader": coalesce("leader", "key")}
    )
    return materialize(labelled_nodes, "components")
