"""Index the shingle sets of a corpus, ranking each shingle by document frequency.

A corpus has about as many shingles as words. They are shuffled as arrays, one row per text batch
and bucket, at little more than eight bytes per shingle. The number of buckets scales with the
corpus, so the work per task stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline

from pawledger.llm.arrays import (
    flatten_list,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_runs,
    slice_batches,
)
from pawledger.llm.words import shingle_sets
from pawledger.operators.joins import hot_key_rows
from pawledger.storage.workspace import materialize

BUCKET_SHINGLES = 1_200_000

# Any shingle outside the 262,144 most frequent accounts for less than 1/262,144 of all occurrences.
MAX_HOT_SHINGLES = 1 << 18
_BATCH_HOT_THRESHOLD = 4

# Frequencies are quantized to one byte on a log scale, with this many levels per doubling.
_LEVELS_PER_DOUBLING = 3

Keys = TypeVar("Keys", Column, np.ndarray)


class ShingleIndex:
    """Word shingle index over a DataFrame with `key`, `id` and `text`, built in one pass over the texts.

    `documents` has `key`, `id`, `size` and `digest`, a 128-bit hash of the shingle set (null if it is empty).
    `distinct_sets` has the same columns for the first document per digest, plus the document count in `copies`.
    """

    def __init__(self, df: DataFrame, shingle_size: int):
        self._texts = df.select("key", "id", "text")
        self._width = shingle_size
        self._batches = materialize(
            self._texts.mapInArrow(
                lambda batches: (
                    _summarise_batch(batch, shingle_size)
                    for batch in slice_batches(batches)
                ),
                "documents array<struct<key long, id long, size long, digest binary>>, "
                "repeated array<struct<shingle long, holders long>>",
            ),
            "shingle-summary",
        )
        self.documents = self._batches.select(inline("documents"))
        min_exprs = [F.min(column).alias(column) for column in ("key", "id", "size")]
        sets = (
            self.documents.filter("size > 0")
            .groupBy("digest")
            .agg(*min_exprs, count("*").alias("copies"))
        )
        self.distinct_sets = materialize(sets, "sets")

    def sets_with_overlap(self, min_overlap_pct: int) -> DataFrame:
        """Find distinct sets sharing at least `min_overlap_pct`% of their shingles (minimum two) with other documents.

        Returns `key`, `size`, `shingles` (shared shingles only, rarest first, in a global order),
        `prefix` (enough leading shingles that any set with this overlap has two of them in its own
        prefix), `prefix_bits` (the sum of the log2 document frequencies in the prefix) and
        `rarest_bits` (the log2 document frequency of the first shingle).
        """
        sc = self._texts.sparkSession.sparkContext
        shingle_size = self._width
        total_shingles = self.documents.agg(F.sum("size")).first()[0] or 0
        num_buckets = max(
            sc.defaultParallelism, math.ceil(total_shingles / BUCKET_SHINGLES)
        )
        hot_shingles_bc = sc.broadcast(self._hot_shingles())

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _emit_postings(
                    batch, shingle_size, num_buckets, hot_shingles_bc.value[0]
                )
                for batch in slice_batches(batches)
            )

        def filter_shared(postings: pa.Table) -> pa.Table:
            return _filter_shared_shingles(
                postings, num_buckets, *hot_shingles_bc.value
            )

        def build_sets(postings: pa.Table, sets: pa.Table) -> pa.Table:
            return _build_shingle_sets(postings, sets, min_overlap_pct)

        postings_schema = (
            "bucket long, keys array<long>, counts array<int>, shingles array<long>"
        )
        postings = self._texts.drop("id").mapInArrow(emit_postings, postings_schema)
        shared_postings = postings.groupBy("bucket").applyInArrow(
            filter_shared, f"{postings_schema}, levels array<tinyint>"
        )
        sets = self.distinct_sets.select(
            _hash_to_bucket(col("key"), num_buckets).alias("bucket"), "key", "size"
        )
        cogrouped = shared_postings.groupBy("bucket").cogroup(sets.groupBy("bucket"))
        schema = "key long, size long, shingles array<long>, prefix array<long>, prefix_bits double, rarest_bits double"
        return materialize(
            cogrouped.applyInArrow(build_sets, schema), "shared-shingles"
        )

    def _hot_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingles too frequent for one task, and lower bounds on their document frequencies."""
        hot_shingles = (
            self._batches.select(inline("repeated"))
            .groupBy("shingle")
            .agg(F.sum("holders").alias("holders"))
            .filter(col("holders") > hot_key_rows(self._texts.sparkSession))
            .orderBy(desc("holders"), "shingle")
            .limit(MAX_HOT_SHINGLES)
            .toArrow()
            .sort_by("shingle")
        )
        return hot_shingles["shingle"].to_numpy(), hot_shingles["holders"].to_numpy()


def _hash_to_bucket(keys: Keys, num_buckets: int) -> Keys:
    """Hash keys to buckets with one Lehmer generator step, which gives identical results in Spark and NumPy."""
    prime = 2**31 - 1
    return (keys % prime + prime) * 1_583_458_089 % prime % num_buckets


def _summarise_batch(batch: pa.RecordBatch, shingle_size: int) -> pa.RecordBatch:
    shingles, sizes = shingle_sets(batch["text"], shingle_size)
    bounds = pairwise(lengths_to_offsets(sizes).tolist())
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end].tobytes()) if end > start else None
        for start, end in bounds
    ]
    unique_shingles, doc_freqs = np.unique(shingles, return_counts=True)
    is_frequent = doc_freqs >= _BATCH_HOT_THRESHOLD
    tables = {
        "documents": {
            "key": batch["key"],
            "id": batch["id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
        },
        "repeated": {
            "shingle": unique_shingles[is_frequent],
            "holders": doc_freqs[is_frequent],
        },
    }
    structs = {
        name: pa.record_batch(columns).to_struct_array()
        for name, columns in tables.items()
    }
    return pa.record_batch(
        {name: list_array(rows, [len(rows)]) for name, rows in structs.items()}
    )


def _emit_postings(
    batch: pa.RecordBatch, shingle_size: int, num_buckets: int, hot_shingles: np.ndarray
) -> pa.RecordBatch:
    """Bucket postings by shingle for counting. Hot shingles are already counted, so bucket them by key to avoid skew."""
    shingles, sizes = shingle_sets(batch["text"], shingle_size)
    keys = np.repeat(batch["key"].to_numpy(), sizes)
    bucket_ids = shingles % num_buckets
    is_hot, _ = _search_sorted(hot_shingles, shingles)
    bucket_ids[is_hot] = _hash_to_bucket(keys[is_hot], num_buckets)
    return _pack_postings(bucket_ids, keys, shingles=shingles)


def _filter_shared_shingles(
    postings: pa.Table,
    num_buckets: int,
    hot_shingles: np.ndarray,
    hot_doc_freqs: np.ndarray,
) -> pa.Table:
    """Count one bucket's shingles, keep those in multiple documents, and re-bucket them by document key."""
    # Sort so that a retried task produces identical rows regardless of shuffle fetch order.
    postings = postings.take(pc.sort_indices(pc.list_element(postings["keys"], 0)))
    keys, shingles = _unpack_postings(postings, "shingles")
    _, inverse, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    doc_freqs = doc_freqs[inverse]
    is_hot, hot_indices = _search_sorted(hot_shingles, shingles)
    doc_freqs[is_hot] = hot_doc_freqs[hot_indices]
    keys, shingles, doc_freqs = (
        column[doc_freqs > 1] for column in (keys, shingles, doc_freqs)
    )
    levels = np.round(_LEVELS_PER_DOUBLING * np.log2(doc_freqs)).astype(np.int8)
    return pa.table(
        _pack_postings(
            _hash_to_bucket(keys, num_buckets), keys, shingles=shingles, levels=levels
        )
    )


def _build_shingle_sets(
    postings: pa.Table, sets: pa.Table, min_overlap_pct: int
) -> pa.Table:
    sets = sets.sort_by("key")
    set_keys = sets["key"].to_numpy()
    sizes = sets["size"].to_numpy()
    keys, shingles, levels = _unpack_postings(postings, "shingles", "levels")
    matched, set_indices = _search_sorted(set_keys, keys)
    shared_counts = np.bincount(set_indices, minlength=len(sets))
    excess_overlap = shared_counts - np.maximum(
        (sizes * min_overlap_pct + 99) // 100, 2
    )
    is_candidate = excess_overlap >= 0

    set_indices, shingles, levels = (
        column[is_candidate[set_indices]]
        for column in (set_indices, shingles[matched], levels[matched])
    )
    order = np.lexsort((shingles, levels, set_indices))
    lengths = shared_counts[is_candidate]
    prefix_lengths = excess_overlap[is_candidate] + 2
    prefix_indices = order[
        concat_ranges(lengths_to_offsets(lengths)[:-1], prefix_lengths)
    ]
    return pa.table(
        {
            "key": set_keys[is_candidate],
            "size": sizes[is_candidate],
            "shingles": list_array(shingles[order], lengths),
            "prefix": list_array(shingles[prefix_indices], prefix_lengths),
            "prefix_bits": row_sums(levels[prefix_indices], prefix_lengths)
            / _LEVELS_PER_DOUBLING,
            "rarest_bits": levels[order[lengths_to_offsets(lengths)[:-1]]]
            / _LEVELS_PER_DOUBLING,
        }
    )


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values present in `sorted_array`, and their indices in it."""
    indices = np.searchsorted(sorted_array, values)
    found = (
        sorted_array.take(indices, mode="clip") == values
        if len(sorted_array)
        else np.zeros(len(values), bool)
    )
    return found, indices[found]


def _pack_postings(
    bucket_ids: np.ndarray, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, with the keys run-length encoded."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids, keys = bucket_ids[order], keys[order]
    starts, lengths = find_runs(bucket_ids)
    key_starts, counts = find_runs(bucket_ids, keys)
    _, keys_per_bucket = find_runs(bucket_ids[key_starts])
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts],
            "keys": list_array(keys[key_starts], keys_per_bucket),
            "counts": list_array(counts.astype(np.int32), keys_per_bucket),
            **{
                name: list_array(values[order], lengths)
                for name, values in columns.items()
            },
        }
    )


def _unpack_postings(postings: pa.Table, *columns: str) -> list[np.ndarray]:
    keys, counts, *values = (
        flatten_list(postings[name])[0] for name in ("keys", "counts", *columns)
    )
    return [np.repeat(keys, counts), *values]
