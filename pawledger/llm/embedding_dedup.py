"""Find near-duplicate embeddings by cosine similarity, using an exact metric range join.

On the unit sphere a cosine threshold is a Euclidean radius. Each vector is assigned to the cell of its
nearest pivot. By the triangle inequality, if a matching pair spans two cells, at least one vector lies
within half the radius of their boundary, so only such vectors are replicated (`_GUEST`). Cells are then
joined independently, in tiles of bounded size. The same inequality shows that vectors within half the
radius of their pivot (`_CORE`) all match each other, so a dense cluster is counted without pairwise
comparisons. The cell's remaining vectors are its border (`_RIM`).

Pivots come from a bounded sample and affect only the number of comparisons, never the result. How much
they prune depends on the data: uniformly distributed high-dimensional vectors are near most cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnull,
    lit,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from pawledger.llm.arrays import flatten_list, list_array
from pawledger.llm.columns import with_surrogate_key
from pawledger.llm.linking import assign_tiles, tile_roots, with_connected_components
from pawledger.llm.salting import join_salted
from pawledger.storage.workspace import materialize, materialize_result

PIVOT_SAMPLE_SIZE = 2_048
BLOCK_VECTORS = 1_500

# A space of n vectors gets sqrt(n / 32) cells, trading off cell size against replication.
_CELL_DIVISOR = 32
_ASSIGNMENT_BATCH_SIZE = 1_024

# Safety margin for geometric bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-6

_CORE, _RIM, _GUEST = range(3)


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    *,
    pivot_sample: int = PIVOT_SAMPLE_SIZE,
    block_vectors: int = BLOCK_VECTORS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Match all pairs of rows whose double-precision cosine similarity is at least `min_cosine`.

    Only vectors of the same dimension are compared and, if `within` names a column, only those with an
    equal, non-null value in it. Vectors that are null, zero or contain a null or non-finite element
    never match. Duplicate rows match each other.

    Returns one row per input row: the id, `n_links` (the number of direct matches), `component_id` (the
    smallest id in the connected component, null if all are null) and `kept`, true for one row with that id.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    label = col(within) if within else lit(0)
    vector = when(
        label.isNotNull() & _is_finite_nonzero(col(vector_column)), col(vector_column)
    )
    rows = with_surrogate_key(df, id_column, label=label, vector=vector)

    def compute() -> DataFrame:
        agg_exprs = [
            F.min("key").alias("key"),
            F.min("id").alias("id"),
            count("*").alias("copies"),
        ]
        distinct_df = materialize(
            rows.dropna(subset="vector").groupBy("label", "vector").agg(*agg_exprs),
            "vectors",
        )
        cells = _assign_cells(distinct_df, min_cosine, pivot_sample)
        links = _core_links(cells).unionByName(
            _pairwise_links(cells, distinct_df, min_cosine, block_vectors)
        )
        links = materialize(links, "vector-links")
        nodes = distinct_df.join(
            links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        nodes = with_connected_components(nodes, links.select("key", "root")).drop(
            "key", "id"
        )

        n_links = coalesce("links", lit(0)) + col("copies") - 1
        is_canonical = col("key") == col("leader")
        valid_df = join_salted(rows, nodes, ["label", "vector"], load=col("copies"))
        valid_df = valid_df.select("id", n_links, "component_id", is_canonical)
        invalid_df = rows.filter(isnull("vector")).select("id", lit(0), "id", lit(True))
        return valid_df.union(invalid_df).toDF(
            id_column, "n_links", "component_id", "kept"
        )

    return materialize_result(df.sparkSession, compute, "vector-classes")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _assign_cells(
    distinct_df: DataFrame, min_cosine: float, pivot_sample: int
) -> DataFrame:
    """Return one row per vector and assigned cell (`place`), with its `role` there and its primary cell (`home`).

    On the primary cell's row, `lower_visits` lists the lower-numbered cells the vector is replicated to.
    """
    angle = math.acos(min_cosine)
    sized_df = distinct_df.withColumn("length", size("vector"))
    spaces = sized_df.groupBy("label", "length").agg(
        F.min("key").alias("space"),
        count("*").alias("vectors"),
        ceil(sqrt(count("*") / _CELL_DIVISOR)).alias("cells"),
    )
    sample = materialize(
        sized_df.orderBy(xxhash64("key"))
        .limit(pivot_sample)
        .select("length", "vector"),
        "sample",
    )
    pivots_bc = distinct_df.sparkSession.sparkContext.broadcast(
        {
            dim: _choose_pivots(_unit_vectors(group), angle)
            for dim, group in _group_by_length(sample.toArrow())
        }
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, group in _group_by_length(batch):
                pivots = pivots_bc.value.get(dim, np.eye(1, dim))
                for start in range(0, len(group), _ASSIGNMENT_BATCH_SIZE):
                    yield _assign_batch_to_cells(
                        group.slice(start, _ASSIGNMENT_BATCH_SIZE), pivots, angle
                    )

    joined_df = join_salted(
        sized_df,
        materialize(spaces, "spaces"),
        ["label", "length"],
        load=col("vectors"),
    )
    joined_df = joined_df.drop("label", "id", "vectors")
    schema = "space long, key long, copies long, cell long, home long, role long, lower_visits array<long>"
    cells = joined_df.mapInArrow(assign_partition, schema).withColumn(
        "place", struct("space", "cell")
    )
    return materialize(cells.drop("space", "cell"), "cells")


def _choose_pivots(sample: np.ndarray, angle: float) -> np.ndarray:
    """Cluster the sample greedily and return unit centroids, largest cluster first. Singletons are included."""
    cluster_sums = []
    while len(sample):
        is_neighbour = sample @ sample[0] >= math.cos(angle) - _TOLERANCE
        cluster_sums.append(sample[is_neighbour].sum(axis=0))
        sample = sample[~is_neighbour]
    weights = np.linalg.norm(cluster_sums, axis=1)
    return (cluster_sums / weights[:, None])[
        np.argsort(-weights.round(6), kind="stable")
    ]


def _assign_batch_to_cells(
    batch: pa.RecordBatch, pivots: np.ndarray, angle: float
) -> pa.RecordBatch:
    num_cells = batch["cells"].to_numpy()[:, None]
    pivots = pivots[: num_cells.max()]
    cell_ids = np.arange(len(pivots))
    radius = 2 * math.sin(angle / 2) + _TOLERANCE
    distances = np.where(
        cell_ids < num_cells, _pairwise_distances(_unit_vectors(batch), pivots), np.inf
    )
    primary = distances.argmin(axis=1, keepdims=True)
    min_dist = distances.min(axis=1, keepdims=True)

    # By the triangle inequality, the boundary is at least half the difference of the two distances away.
    in_cell = distances - min_dist <= radius
    # Refine the remaining candidates using the exact distance to the hyperplane bisecting the two pivots.
    in_cell &= (
        distances**2 - min_dist**2
        <= radius * _pairwise_distances(pivots[primary[:, 0]], pivots) + _TOLERANCE
    )

    row_idx, cell_idx = np.nonzero(in_cell)
    is_primary = cell_idx == primary[row_idx, 0]
    lower_replicas = in_cell & (cell_ids < primary)
    primary_role = np.where(
        min_dist[row_idx, 0] <= 2 * math.sin(angle / 4) - _TOLERANCE, _CORE, _RIM
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(row_idx) for name in ("space", "key", "copies")},
            "cell": cell_idx,
            "home": primary[row_idx, 0],
            "role": np.where(is_primary, primary_role, _GUEST),
            "lower_visits": list_array(
                np.nonzero(lower_replicas)[1],
                lower_replicas.sum(axis=1)[row_idx] * is_primary,
            ),
        }
    )


def _core_links(cells: DataFrame) -> DataFrame:
    core = cells.filter(col("role") == _CORE)
    totals = core.groupBy("place").agg(
        F.sum("copies").alias("total"), F.min("key").alias("root")
    )
    links = (col("total") - col("copies")).alias("links")
    return join_salted(
        core, materialize(totals, "cores"), ["place"], load=col("total")
    ).select("key", links, "root")


def _pairwise_links(
    cells: DataFrame, distinct_df: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Compare each cell's own vectors (build side) with its border vectors and replicas (probe side)."""
    build_df = cells.filter(col("role") != _GUEST).withColumn("is_guest", lit(False))
    probe_df = cells.filter(col("role") != _CORE).withColumn("is_guest", lit(True))
    tiles = assign_tiles(
        build_df.unionByName(probe_df).withColumn("weight", lit(1)), block_vectors
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    tiled_vectors = tiles.join(distinct_df.select("key", "vector"), "key")
    return tiled_vectors.groupBy("tile").applyInArrow(
        compare, "key long, links long, root long"
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by([("is_guest", "ascending"), ("key", "ascending")])
    keys, copies, roles, is_probe = (
        tile[name].to_numpy() for name in ("key", "copies", "role", "is_guest")
    )
    build_size = np.count_nonzero(~is_probe)
    build = slice(build_size)
    probe = slice(build_size, None)
    vectors, norms = _scale_vectors(tile)
    cosines = vectors[build] @ vectors[probe].T
    cosines /= np.outer(norms[build], norms[probe])

    # A pair of border vectors appears in both orders, so count only one.
    is_border = roles == _RIM
    matches = (cosines >= min_cosine) & ~(
        np.outer(is_border[build], is_border[probe])
        & (keys[build, None] >= keys[probe])
    )
    # A pair replicated to each other's cells also appears twice. Count it in the lower-numbered cell.
    primary_cells, (replica_cells, counts) = tile["home"].to_numpy(), flatten_list(
        tile["lower_visits"]
    )
    is_replicated = np.zeros((len(tile), primary_cells.max() + 1), bool)
    is_replicated[np.repeat(np.arange(len(tile)), counts), replica_cells] = True
    matches &= ~is_replicated[build, primary_cells[probe]]

    links = np.concatenate([matches @ copies[probe], copies[build] @ matches])
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[build, probe], adjacency[probe, build] = matches, matches.T
    return pa.table(
        {"key": keys, "links": links, "root": tile_roots(adjacency, keys)}
    ).filter(links > 0)


def _group_by_length(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    for length in pc.unique(rows["length"]).to_pylist():
        yield length, rows.filter(pc.equal(rows["length"], length))


def _scale_vectors(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled float64 vectors and their norms. Scaling by a power of two is exact and prevents overflow."""
    vectors = flatten_list(rows["vector"])[0].astype(np.float64).reshape(len(rows), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors, norms = _scale_vectors(rows)
    return vectors / norms[:, None]


def _pairwise_distances(unit_a: np.ndarray, unit_b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_a @ unit_b.T, 0))
