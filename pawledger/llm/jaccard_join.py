"""Find near-duplicate documents with a size-aware heavy-light similarity join on word shingle sets.

Based on Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (SIGMOD 2018).
Two similar sets share at least two shingles of their prefixes, that is, of their rarest shingles.
Small sets enumerate all two-element subsets of their prefix and use them as join keys. Large sets
have too many subsets, and scan the posting lists of their prefix shingles instead. The size boundary
between the two is chosen to minimise the estimated cost.

A posting list can hold a third of the corpus, so lists are never expanded into pairs:

1. Each set is assigned to its longest posting list and compared within a block of bounded size. This
   yields clusters (`team`): sets that are already connected, or have all been compared with each other.
2. Each set probes all its posting lists for other clusters and is compared with their members.

Every candidate pair is therefore verified or known to be connected, and a very large group of near
duplicates takes time linear in its size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    flatten,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from pawledger.llm.arrays import flatten_list
from pawledger.llm.columns import (
    pack_columns,
    with_surrogate_key,
    sanitize_text,
    unpack_columns,
    exclude_keys,
)
from pawledger.llm.linking import (
    assign_block,
    num_blocks,
    assign_tiles,
    tile_roots,
    with_connected_components,
)
from pawledger.llm.salting import join_salted
from pawledger.llm.shingle_index import ShingleIndex
from pawledger.storage.workspace import materialize, materialize_result

BLOCK_SETS = 1_000

# A set uses one block slot per this many shingles, which also bounds the number of shingles in a block.
_SHINGLES_PER_SLOT = 1_000
_MAX_MATRIX_CELLS = 4_000_000

# Approximate number of sets replicated to every block of a long posting list, to connect matches across blocks.
_NUM_PIVOTS = 8


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    size_boundary: int | None = None,
    block_sets: int = BLOCK_SETS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, matching pairs with a Jaccard similarity of at least `percent`.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. A text with fewer than
    `shingle_words` words has one shingle. A null or blank text has none and never matches.
    Shingles are compared by a 64-bit hash; candidates are never sampled or capped.

    Returns one row per input row: the id, `n_shingles`, `component_id` (the smallest id in the component,
    null if all are null) and `kept`, which is true for exactly one row with that id.
    `size_boundary` overrides the cost-based boundary. Neither it nor `block_sets` changes the result.
    """
    rows = with_surrogate_key(docs, id_column, text=sanitize_text(text_column))
    classes = _compute_duplicate_classes(
        rows, shingle_words, percent, size_boundary, block_sets
    )
    return classes.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove near duplicates, returning the rows that `near_duplicate_classes` keeps with all their columns."""
    rows = with_surrogate_key(
        docs, id_column, text=sanitize_text(text_column), row=pack_columns(docs)
    )
    duplicates = _compute_duplicate_classes(
        rows, shingle_words, percent, None, BLOCK_SETS
    ).filter(~col("kept"))
    return exclude_keys(rows, duplicates).select(unpack_columns("row", docs))


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    size_boundary: int | None = None,
    block_sets: int = BLOCK_SETS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return the matches underlying `near_duplicate_classes` as a membership table and pairs of representatives.

    Documents with the same shingle set are represented by their smallest id. The membership table has each
    row's id and its `representative_id`, null for an empty set. The pairs have `first_id`, `second_id` and
    `similarity`. Every match is emitted, so prefer `near_duplicate_classes` for very large duplicate groups.
    """
    rows = with_surrogate_key(docs, id_column, text=sanitize_text(text_column))
    index, sets, postings = _build_index(rows, shingle_words, percent, size_boundary)
    clusters = _longest_posting_lists(postings).withColumnRenamed("signature", "team")
    probe_df = _find_candidate_clusters(postings, clusters, percent).union(
        clusters.select("team", "key", "weight")
    )

    def compare(tile: pa.Table) -> pa.Table:
        keys = tile["key"].to_numpy()
        sizes = tile["size"].to_numpy()
        overlap = _intersection_sizes(tile)
        left, right = np.nonzero(
            _meets_jaccard_threshold(overlap, sizes, percent) & (keys[:, None] < keys)
        )
        similarity = overlap[left, right] / (
            sizes[left] + sizes[right] - overlap[left, right]
        )
        return pa.table(
            {"first": keys[left], "second": keys[right], "similarity": similarity}
        )

    pairs = _build_tiles(sets, clusters, probe_df, block_sets).applyInArrow(
        compare, "first long, second long, similarity double"
    )
    pairs = pairs.distinct()
    for side in ("first", "second"):
        pairs = pairs.join(
            index.distinct_sets.select(
                col("key").alias(side), col("id").alias(f"{side}_id")
            ),
            side,
        )
    representatives = index.distinct_sets.select(
        "digest", "copies", col("id").alias("representative_id")
    )
    membership = join_salted(
        index.documents, representatives, ["digest"], load=col("copies")
    )
    membership = membership.unionByName(
        index.documents.filter("size = 0"), allowMissingColumns=True
    )
    return (
        membership.select(col("id").alias(id_column), "representative_id"),
        pairs.select("first_id", "second_id", "similarity"),
    )


def min_cost_boundary(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the largest set size that should enumerate subsets, given rows of (size, subset cost, list cost)."""
    costs = [(0, 0, 0), *sorted(costs)]
    extra_cost = np.cumsum(
        [subset_cost - list_cost for _, subset_cost, list_cost in costs]
    )
    return costs[np.argmin(extra_cost)][0]


def _compute_duplicate_classes(
    rows: DataFrame,
    shingle_words: int,
    percent: int,
    boundary: int | None,
    block_sets: int,
) -> DataFrame:
    def compute() -> DataFrame:
        index, sets, postings = _build_index(rows, shingle_words, percent, boundary)
        local_edges = _link_within_lists(
            sets, _longest_posting_lists(postings), percent, block_sets
        )
        cross_edges = _link_across_clusters(
            sets, postings, _assign_clusters(local_edges), percent, block_sets
        )
        components = with_connected_components(
            index.distinct_sets,
            local_edges.select("key", "root").unionByName(cross_edges),
        )

        nonempty_docs = join_salted(
            index.documents,
            components.drop("key", "id", "size"),
            ["digest"],
            load=col("copies"),
        )
        empty_docs = index.documents.filter("size = 0").withColumns(
            {"leader": col("key"), "component_id": col("id")}
        )
        is_canonical = (col("key") == col("leader")).alias("kept")
        return (
            nonempty_docs.drop("copies")
            .unionByName(empty_docs)
            .select("key", "id", "size", "component_id", is_canonical)
        )

    return materialize_result(rows.sparkSession, compute, "near-duplicates")


def _build_index(
    rows: DataFrame, shingle_words: int, percent: int, boundary: int | None
) -> tuple[ShingleIndex, DataFrame, DataFrame]:
    """Return the shingle index, the candidate sets and their postings."""
    if shingle_words < 1 or not 50 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be above 50 and at most 100"
        )
    index = ShingleIndex(rows, shingle_words)
    sets = index.sets_with_overlap(percent).withColumn(
        "weight", ceil(col("size") / _SHINGLES_PER_SLOT)
    )
    return (
        index,
        sets,
        _build_postings(
            sets, percent, _choose_boundary(sets) if boundary is None else boundary
        ),
    )


def _choose_boundary(sets: DataFrame) -> int:
    """Choose the boundary from both strategies' estimated shuffle rows, over at most a few hundred size buckets.

    A posting list is scanned by cluster. Since sets are assigned to their longest list, cluster sizes in a list
    tend to shrink geometrically, making the cost logarithmic in its length. Each subset also has a posting list.
    It omits sets that share one shingle by chance, but holds all near duplicates, like the rarest shingle's list.
    """
    prefix_len = F.size("prefix").cast("double")
    costs = sets.groupBy(floor(8 * log2("size")).alias("size_class")).agg(
        F.max("size"),
        F.sum(prefix_len * (prefix_len - 1) / 2 * col("rarest_bits")),
        F.sum("prefix_bits"),
    )
    return min_cost_boundary(costs.drop("size_class").collect())


def _build_postings(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Build the postings for each `signature` (a subset or a single shingle) shared by at least two sets."""
    prefix, size = col("prefix"), col("size")

    def hash_pairs(first: Column, pos: Column) -> Column:
        return transform(
            F.slice(prefix, pos + 2, F.size(prefix)),
            lambda second: xxhash64(first, second),
        )

    def explode_signatures(signatures: Column, condition: Column) -> DataFrame:
        return sets.filter(condition).select(
            explode(signatures).alias("signature"), "key", "size", "weight"
        )

    light = explode_signatures(flatten(transform(prefix, hash_pairs)), size <= boundary)
    # Small sets that are big enough to match a large one must also appear in the single-shingle posting lists.
    heavy = explode_signatures(
        F.slice(prefix, 1, F.size(prefix) - 1), 100 * size >= percent * (boundary + 1)
    )
    postings = light.unionByName(heavy)
    list_lengths = (
        postings.groupBy("signature")
        .agg(count("*").alias("list_length"))
        .filter("list_length > 1")
    )
    joined_df = join_salted(
        postings,
        materialize(list_lengths, "lists"),
        ["signature"],
        load=col("list_length"),
    )
    return materialize(joined_df, "list-entries")


def _longest_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the `signature` of each set's longest posting list."""
    longest = F.max(struct("list_length", "signature"))["signature"]
    return materialize(
        postings.groupBy("key", "weight").agg(longest.alias("signature")), "home-lists"
    )


def _link_within_lists(
    sets: DataFrame, assignments: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Compare sets within blocks of their assigned posting list.

    Each set has one primary row (`at_home`); pivots also have replicas. A set's cluster (`team`) is the
    smallest pivot key it is connected to in the block. Sets connected to no pivot share one cluster.
    """
    sizes = assignments.groupBy("signature").agg(
        count("*").alias("members"),
        num_blocks(col("weight"), block_sets).alias("blocks"),
    )
    primary_block = assign_block("key", "blocks")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    is_pivot = (col("blocks") > 1) & (
        pmod(xxhash64("key", "signature"), "members") < _NUM_PIVOTS
    )
    members = (
        join_salted(
            assignments,
            materialize(sizes, "home-sizes"),
            ["signature"],
            load=col("members"),
        )
        .join(sets.select("key", "size", "shingles"), "key")
        .withColumn(
            "block", explode(when(is_pivot, all_blocks).otherwise(array(primary_block)))
        )
        .withColumns({"is_scout": is_pivot, "at_home": col("block") == primary_block})
    )

    def compare(block: pa.Table) -> pa.Table:
        keys = block["key"].to_numpy()
        pivot_mask = block["is_scout"].to_numpy()
        roots = _component_roots(block, percent)
        cluster_ids = np.full_like(
            keys, keys[~np.isin(roots, roots[pivot_mask])].min(initial=keys.max())
        )
        for pivot_key, root in sorted(
            zip(keys[pivot_mask], roots[pivot_mask]), reverse=True
        ):
            cluster_ids[roots == root] = pivot_key
        return pa.table(
            {
                "key": keys,
                "root": roots,
                "team": cluster_ids,
                "at_home": block["at_home"],
            }
        )

    schema = "key long, root long, team long, at_home boolean"
    return materialize(
        members.groupBy("signature", "block").applyInArrow(compare, schema),
        "linked-in-lists",
    )


def _assign_clusters(local_edges: DataFrame) -> DataFrame:
    """Return each set's cluster, reassigning a pivot's members to the smallest pivot it connects to in any block."""
    pivot_map = (
        local_edges.filter(~col("at_home"))
        .groupBy("key")
        .agg(F.min("team").alias("met"))
        .toDF("team", "met")
    )
    joined_df = join_salted(
        local_edges.filter("at_home"),
        materialize(pivot_map, "scouts"),
        ["team"],
        "left",
    )
    return materialize(
        joined_df.select("key", coalesce("met", "team").alias("team")), "teams"
    )


def _link_across_clusters(
    sets: DataFrame,
    postings: DataFrame,
    clusters: DataFrame,
    percent: int,
    block_sets: int,
) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return pa.table({"key": tile["key"], "root": _component_roots(tile, percent)})

    probe_df = _find_candidate_clusters(postings, clusters, percent)
    return _build_tiles(sets, clusters, probe_df, block_sets).applyInArrow(
        compare, "key long, root long"
    )


def _find_candidate_clusters(
    postings: DataFrame, clusters: DataFrame, percent: int
) -> DataFrame:
    """Scan each set's posting lists for other clusters. The cluster with fewer sets in a list probes the other."""
    postings = materialize(
        postings.join(clusters.select("key", "team"), "key"), "team-entries"
    )
    stats = postings.groupBy("signature", "team", "list_length").agg(
        count("*").alias("present"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    stats = materialize(
        stats.filter(col("present") < col("list_length")), "mixed-lists"
    )
    rank = struct("present", "team")
    probe_df = join_salted(
        postings,
        stats.select("signature", "team", rank.alias("own_rank")),
        ["signature", "team"],
    )
    build_df = stats.withColumn("rank", rank).withColumnsRenamed(
        {"team": "place", "list_length": "scanned_by"}
    )
    size = col("size")
    size_filter = (100 * size >= percent * col("smallest")) & (
        percent * size <= 100 * col("largest")
    )
    candidates = join_salted(probe_df, build_df, ["signature"], load=col("scanned_by"))
    return (
        candidates.filter((col("own_rank") < col("rank")) & size_filter)
        .select("place", "key", "weight")
        .distinct()
    )


def _build_tiles(
    sets: DataFrame, clusters: DataFrame, probe_df: DataFrame, block_sets: int
) -> GroupedData:
    """Group sets into tiles so that each probe set is paired with every member of its candidate cluster."""
    build_df = (
        clusters.select("team", "key")
        .join(sets, "key")
        .select("team", "key", "weight", lit(False))
    )
    tiles = assign_tiles(
        materialize(
            probe_df.withColumn("is_guest", lit(True)).union(build_df), "visits"
        ),
        block_sets,
    )
    return (
        tiles.select("tile", "key")
        .join(sets.select("key", "size", "shingles"), "key")
        .groupBy("tile")
    )


def _component_roots(sets: pa.Table, percent: int) -> np.ndarray:
    return tile_roots(
        _meets_jaccard_threshold(
            _intersection_sizes(sets), sets["size"].to_numpy(), percent
        ),
        sets["key"].to_numpy(),
    )


def _meets_jaccard_threshold(
    overlap: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check `100 * overlap >= percent * (a + b - overlap)` for all pairs, where a and b are the set sizes."""
    return (100 + percent) * overlap - percent * sizes[:, None] >= percent * sizes


def _intersection_sizes(sets: pa.Table) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices."""
    shingles, lengths = flatten_list(sets["shingles"])
    num_sets = len(sets)
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_partly_shared = (doc_freq > 1) & (doc_freq < num_sets)
    mask = is_partly_shared[shingle_ids]
    row_idx = np.repeat(np.arange(num_sets), lengths)[mask]
    col_idx = (np.cumsum(is_partly_shared) - 1)[shingle_ids[mask]]

    overlap = np.full(
        (num_sets, num_sets), np.count_nonzero(doc_freq == num_sets), np.int64
    )
    num_cols = np.count_nonzero(is_partly_shared)
    chunk_size = _MAX_MATRIX_CELLS // num_sets
    for start in range(0, num_cols, chunk_size):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_size)
        incidence = np.zeros((num_sets, min(chunk_size, num_cols - start)), np.float32)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
    return overlap
