"""A Parquet table that incremental and streaming jobs append to one batch at a time."""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, left, length, lit, xxhash64
from pyspark.sql.types import StructType

from pawledger.functions.columns import all_of
from pawledger.operators.dedup import last_per_key
from pawledger.operators.joins import join_null_safe
from pawledger.session import defaults
from pawledger.sources.tables import empty_table
from pawledger.storage.files import Folder
from pawledger.storage.outputs import overwrite_writer

BATCH_ID = "batch_id"

_COMPACTION_RATIO = 10

# Batch id of the base written by `load`.
_INITIAL_LOAD_BATCH_ID = -1

# The initial load writes null-key rows to separate files, so a scan for them can skip the rest via Parquet statistics.
_KEYLESS = "keyless"

# A task sorts its rows by output partition unless the writer limit exceeds the number of files it needs (two).
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Keys that differ only in their last characters form a block, since ids are issued and updated in contiguous ranges.
_KEY_BLOCK_COLUMN = "key_block"
_BLOCK_DIGITS = 3
_ROW_GROUP_BYTES = 8 * 1024 * 1024

# Above this many blocks a filter would prune little, so the lookup falls back to a full table scan.
_MAX_FILTER_BLOCKS = 20_000

MergeRule = Callable[[DataFrame, Sequence[str]], DataFrame]


def newest_batch_wins(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rule: keep the row from the latest batch for each key (upsert)."""
    return last_per_key(rows, keys, [BATCH_ID])


def batches_add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rule: sum the value columns across batches for each key."""
    sums = [
        F.sum(name).alias(name)
        for name in rows.columns
        if name not in (*keys, BATCH_ID)
    ]
    return rows.groupBy(*keys).agg(*sums, F.max(BATCH_ID).alias(BATCH_ID))


class _TablePart(NamedTuple):
    kind: str
    number: int
    size: int


class BatchTable:
    """A merge-on-read table made of an optional base plus one Parquet directory per batch.

    Adding a batch writes only that batch, regardless of table size. Readers merge the rows of each
    key using the table's merge rule; a table without one is append-only. A directory is committed once
    a numbered manifest in `_contents` lists it, so an interrupted write leaves the table unchanged and
    old directories never need to be listed. Batch ids must increase, and only one writer is supported.

    `compact` merges the batches into a new base. The directories it supersedes, numbered up to its
    batch id, are no longer read and can be expired once active readers have finished.

    Setting `looked_up_by` to a string column clusters rows by key prefix, or by `sorted_by` if given,
    so lookups can prune row groups using Parquet statistics and dictionaries.

    Set `batches_beat_loaded` only if every batch row has a key and the merge rule prefers it to any
    row passed to `load`. Reads then drop the initially loaded rows for those keys without merging them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        merge_rule: MergeRule | None = None,
        *,
        looked_up_by: str | None = None,
        sorted_by: str = _KEY_BLOCK_COLUMN,
        batches_beat_loaded: bool = False,
    ):
        self._spark, self._path = spark, str(path)
        self._contents = Folder(spark, posixpath.join(path, "_contents"))
        self._schema = StructType.fromDDL(f"{schema}, {BATCH_ID} bigint")
        self._columns = self._schema.names[:-1]
        self._keys, self._merge = list(keys), merge_rule
        self._looked_up_by = looked_up_by
        self._sorted_by = sorted_by
        self._batches_beat_loaded = batches_beat_loaded
        self._versions_seen = 0

    def load(self, rows: DataFrame) -> None:
        """Write the initial load without merging it. No-op if the table already has a commit."""
        if not self._live():
            with defaults(self._spark, _CONCURRENT_WRITER_SETTINGS):
                self._commit([self._write("base", _INITIAL_LOAD_BATCH_ID, rows)])

    def next_batch_id(self) -> int:
        """Return the highest committed batch id plus one, or 0 for a new table."""
        return max((part.number for part in self._live()), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed, either on its own or compacted into a base."""
        return any(
            batch_id == part_id or (kind == "base" and batch_id < part_id)
            for kind, part_id, _ in self._live()
        )

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch idempotently and return its stored rows. The result is empty if the batch was compacted."""
        if not self.has_batch(batch_id):
            if batch_id < self.next_batch_id():
                raise ValueError(
                    f"batch {batch_id} comes after a higher batch id in {self._path}"
                )
            self._commit([*self._live(), self._write("batch", batch_id, rows)])
        return self._scan(
            [part for part in self._live() if part[:2] == ("batch", batch_id)]
        ).select(*self._columns)

    def entries(self, before: int | None = None) -> DataFrame:
        """Return the stored rows unmerged, optionally limited to batch ids below `before`."""
        return self._scan(self._live(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot of the table, or the snapshot preceding batch `before`.

        Only keys that occur in a batch are merged; the rest of the base is passed through.
        """
        bases, batches = _split_base_and_batches(self._live(before))
        base_df = self._scan(bases).drop(BATCH_ID)
        delta_df = self._scan(batches)
        if self._merge and bases:
            # Null-key rows would all shuffle to one task, so they skip the join unless a batch also has null keys.
            is_keyless = self._is_keyless()
            skip_join = is_keyless & lit(
                self._batches_beat_loaded or delta_df.filter(is_keyless).isEmpty()
            )
            delta_keys = delta_df.select(*self._keys)
            join_df = base_df.filter(~skip_join)
            if not (
                self._batches_beat_loaded and bases[0].number == _INITIAL_LOAD_BATCH_ID
            ):
                # Both joins read the same base columns, so they share one scan and shuffle.
                matched_df = join_null_safe(
                    join_df, delta_keys, self._keys, "left_semi"
                )
                delta_df = delta_df.unionByName(
                    matched_df.withColumn(BATCH_ID, lit(bases[0].number))
                )
            base_df = join_null_safe(
                join_df, delta_keys, self._keys, "left_anti"
            ).unionByName(base_df.filter(skip_join))
        return base_df.unionByName(self._merged(delta_df))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but merge and return only the rows that match `keys` on all of its columns."""
        parts, blocks = self._live(before), None
        if self._looked_up_by in keys.columns and _total_size(parts) > _ROW_GROUP_BYTES:
            block_rows = (
                keys.select(_key_block_hash(self._looked_up_by))
                .distinct()
                .take(_MAX_FILTER_BLOCKS + 1)
            )
            blocks = (
                [block for (block,) in block_rows]
                if len(block_rows) <= _MAX_FILTER_BLOCKS
                else None
            )
        return self._merged(
            join_null_safe(self._scan(parts, blocks), keys, keys.columns, "left_semi")
        )

    def needs_compacting(self, max_batches: int) -> bool:
        """Return whether the batches exceed `max_batches` and are large enough to justify rewriting the base.

        This bounds write amplification from compaction to a fixed multiple of the bytes added.
        """
        bases, batches = _split_base_and_batches(self._live())
        return len(batches) > max_batches and _total_size(
            batches
        ) * _COMPACTION_RATIO >= _total_size(bases)

    def compact(self) -> None:
        """Compact all batches except the latest into a new base.

        The latest batch is kept separate because a restarted stream may replay it, and must then
        read the snapshot that preceded it.
        """
        _, batches = _split_base_and_batches(self._live())
        if len(batches) > 1:
            *_, last_to_compact, latest = batches
            self._commit(
                [
                    self._write(
                        "base", last_to_compact.number, self.read(before=latest.number)
                    ),
                    latest,
                ]
            )

    def _is_keyless(self) -> Column:
        return all_of(isnull(key) for key in self._keys)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return (self._merge(rows, self._keys) if self._merge else rows).select(
            *self._columns
        )

    def _versions(self) -> int:
        """Count the manifests in `_contents` by exponential search, which relies on their consecutive numbering."""
        offset = 1
        while self._contents.exists(str(self._versions_seen + offset - 1)):
            offset *= 2
        unseen = range(self._versions_seen, self._versions_seen + offset - 1)
        self._versions_seen += bisect_left(
            unseen, True, key=lambda version: not self._contents.exists(str(version))
        )
        return self._versions_seen

    def _live(self, before: int | None = None) -> list[_TablePart]:
        """Return the active base, if any, followed by the later batches in order."""
        upper_bound = float("inf") if before is None else before
        for version in reversed(range(self._versions())):
            parts = [
                _TablePart(*part)
                for part in json.loads(self._contents.read_text(str(version)))
            ]
            if parts[0].kind == "batch" or parts[0].number < upper_bound:
                return [part for part in parts if part.number < upper_bound]
        return []

    def _commit(self, parts: list[_TablePart]) -> None:
        self._contents.add_text(str(self._versions()), json.dumps(parts))

    def _folder(self, kind: str, part_id: int) -> str:
        return posixpath.join(self._path, f"{kind}_{part_id}")

    def _scan(
        self, parts: list[_TablePart], blocks: list[int] | None = None
    ) -> DataFrame:
        if not parts or blocks == []:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(
            StructType([*self._schema]).add(_KEY_BLOCK_COLUMN, "long")
        )
        rows = reader.parquet(
            *(self._folder(kind, part_id) for kind, part_id, _ in parts),
            recursiveFileLookup=True,
        )
        if blocks:
            # A SQL string sends thousands of values to the JVM in a single call.
            rows = rows.filter(
                f"{_KEY_BLOCK_COLUMN} IN ({', '.join(f'{block}L' for block in blocks)})"
            )
        return rows.drop(_KEY_BLOCK_COLUMN)

    def _write(self, kind: str, part_id: int, rows: DataFrame) -> _TablePart:
        path = self._folder(kind, part_id)
        options = {}
        partition_by = None
        rows = rows.select(*self._columns, lit(part_id).alias(BATCH_ID)).to(
            self._schema
        )
        if self._looked_up_by:
            rows = rows.withColumn(
                _KEY_BLOCK_COLUMN, _key_block_hash(self._looked_up_by)
            )
            rows = (
                rows.orderBy(self._sorted_by)
                if kind == "base"
                else rows.sortWithinPartitions(self._sorted_by)
            )
            options = {"parquet.block.size": _ROW_GROUP_BYTES}
        if self._merge and part_id == _INITIAL_LOAD_BATCH_ID:
            rows = rows.withColumn(_KEYLESS, self._is_keyless())
            partition_by = _KEYLESS
        overwrite_writer(rows, path).options(**options).parquet(
            path, partitionBy=partition_by
        )
        return _TablePart(
            kind,
            part_id,
            Folder(self._spark, path).size("*/part-*" if partition_by else "part-*"),
        )


def _key_block_hash(key: str) -> Column:
    return xxhash64(left(key, length(key) - _BLOCK_DIGITS))


def _split_base_and_batches(
    parts: list[_TablePart],
) -> tuple[list[_TablePart], list[_TablePart]]:
    return [part for part in parts if part.kind == "base"], [
        part for part in parts if part.kind == "batch"
    ]


def _total_size(parts: list[_TablePart]) -> int:
    return sum(part.size for part in parts)
