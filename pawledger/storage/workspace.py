"""Scratch directories on storage shared by all executors.

Intermediate results are written there as Parquet instead of being cached on executors, so a
retried task can re-read them after an executor is lost.
"""

from __future__ import annotations

import atexit
import logging
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pawledger.session import defaults
from pawledger.storage.files import Folder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.pawledger.outputDir"

# Shuffle files are not needed once a result is materialized. By default they remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, a local session gets a temporary one whose scratch directories are deleted at exit.
    On a cluster the setting is required, because a local temporary directory is not shared between nodes.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_root = _TemporaryRoot()
    atexit.register(temp_root.tidy)
    sc.setCheckpointDir(str(temp_root.path))
    return sc.getCheckpointDir()


class _TemporaryRoot:
    """A local temporary directory. Spark creates the session's checkpoint directory directly under it."""

    def __init__(self):
        self.path = Path(tempfile.mkdtemp(prefix="pawledger-"))

    def tidy(self) -> None:
        """Delete the scratch directories, then the root unless it still contains other data, such as output."""
        for scratch_dir in self.path.glob("*/*-" + "[0-9a-f]" * 32):
            shutil.rmtree(scratch_dir, ignore_errors=True)
        for directory in [*self.path.glob("*"), self.path]:
            with suppress(OSError):
                directory.rmdir()


class _ScratchFolder(Folder):
    """A scratch directory. Its unique, generated name makes it the only kind of `Folder` that is safe to delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, posixpath.join(shared_root(spark), f"{prefix}-{uuid.uuid4().hex}")
        )

    def remove(self) -> None:
        self._fs.delete(self._locate(), True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared root."""
    folder = _ScratchFolder(spark, prefix)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.path


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for persistent output, such as a table or a model. `scratch_scope` never deletes it.

    The path is under the session's configured output directory, falling back to the shared root.
    """
    root = spark.conf.get(OUTPUT_FOLDER_SETTING, None) or posixpath.join(
        shared_root(spark), "output"
    )
    path = posixpath.join(
        root,
        f"{prefix}-{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}",
    )
    log.info("output goes to %s", path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the directories allocated by `new_scratch_path` inside the block."""
    scoped_folders: list[_ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a new scratch directory and read it back.

    This truncates the lineage, avoids recomputing a result with several consumers, and gives Spark
    accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    return materialize_result(df.sparkSession, lambda: df, prefix)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Like `materialize`, but for the result of `compute`, whose own scratch directories are deleted afterwards."""
    path = new_scratch_path(spark, prefix)
    with scratch_scope():
        df = compute()
        with defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
