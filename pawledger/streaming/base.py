"""Base classes for streaming jobs, providing a file source, a checkpoint and idempotent sinks."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from pawledger.schema import TABLE_SCHEMAS
from pawledger.session import defaults
from pawledger.storage.batches import BatchTable, MergeRule

# Use RocksDB with changelog checkpointing, so each batch saves only its changes. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In a stream, `current_timestamp` is the batch timestamp. Spark checkpoints it, so it is unchanged on replay.
_BATCH_TIME = "batch_time"


class StreamJob(ABC):
    """A job that reads one input table as a stream and writes its results under `path`.

    After a restart, Spark replays the unfinished batch with the same id, and a `BatchTable` commits
    each id only once, which gives exactly-once semantics. Every `compact_every` batches, tables are
    compacted as needed so that a long-running job doesn't slow down.
    """

    source_table: ClassVar[str]
    source_columns: ClassVar[Sequence[str]] = ("*",)
    compact_every = 32

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tables: list[BatchTable] = []

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(
        self,
        source_path: str,
        files_per_batch: int,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Stream a Parquet directory every `trigger_interval` or, if unset, until all available files are read."""
        stream_df = (
            self.spark.readStream.schema(TABLE_SCHEMAS[self.source_table])
            .option("maxFilesPerTrigger", files_per_batch)
            # By default, Spark ignores files more than a week older than the newest one.
            .option("maxFileAge", "36500d")
            .parquet(source_path)
            .select(*self.source_columns)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._prepare(stream_df).writeStream.outputMode("update").trigger(**trigger)
        )
        return writer.foreachBatch(self._deliver).start(
            checkpointLocation=posixpath.join(self.path, "checkpoint")
        )

    def catch_up(self, source_path: str, files_per_batch: int) -> DataFrame:
        """Process the files that have not been read yet, and return the result."""
        self.start(source_path, files_per_batch).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        merge_rule: MergeRule | None = None,
        **layout: str,
    ) -> BatchTable:
        self._tables.append(
            BatchTable(
                self.spark,
                posixpath.join(self.path, name),
                schema,
                keys,
                merge_rule,
                **layout,
            )
        )
        return self._tables[-1]

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            for table in self._tables:
                if table.needs_compacting(self.compact_every):
                    table.compact()


class AggregatingJob(StreamJob):
    """A job whose micro-batches contain the updated groups of a streaming aggregation.

    Without a watermark, state is never evicted, so it is stored in RocksDB instead of on the heap.
    """

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def start(
        self,
        source_path: str,
        files_per_batch: int,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        # A streaming query copies the session configuration when it starts.
        with defaults(self.spark, _STATE_STORE_DEFAULTS):
            return super().start(source_path, files_per_batch, trigger_interval)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.aggregate(stream_df.withColumn(_BATCH_TIME, current_timestamp()))

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if all(table.has_batch(batch_id) for table in self._tables):
            # Spark commits state only if the batch is evaluated, so run it even though its output is already written.
            batch_df.write.format("noop").mode("append").save()
        else:
            super()._deliver(batch_df, batch_id)


def is_new_group() -> Column:
    """Return an `AggregatingJob` aggregate that is true if all of a group's rows arrived in the current batch.

    Grouping by a key and keeping only new groups deduplicates the stream like `dropDuplicates`, but
    partial aggregation combines duplicates before the shuffle, so a heavily duplicated key causes no skew.
    """
    return F.min(_BATCH_TIME) == F.max(_BATCH_TIME)
