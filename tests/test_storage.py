"""Test incremental batch tables, output directories and the scratch workspace."""

import atexit
import json
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from pawledger.sources.tables import literal_table
from pawledger.storage.batches import BatchTable, batches_add_up, newest_batch_wins
from pawledger.storage.files import Folder
from pawledger.storage.outputs import overwrite_parquet
from pawledger.storage.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    shared_root,
)
from tests.building import get_file_mtimes, values

SCHEMA = "name string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *records: literal_table(spark, records, SCHEMA)


def test_batch_upsert_replaces_only_matching_keys_and_is_idempotent(
    spark, tmp_path, rows
):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA, ["name"], newest_batch_wins)
    batch_table.load(rows(("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1)))
    batch_table.add(0, rows(("b", 3), (None, 3)))
    initial_mtimes = get_file_mtimes(tmp_path)
    batch_table.add(0, rows(("b", 9)))
    assert get_file_mtimes(tmp_path) == initial_mtimes
    assert values(batch_table.read()) == [(None, 3), ("a", 1), ("a", 1), ("b", 3)]


@pytest.mark.parametrize("loaded", [[], [("b", 1)], [(None, 1)], [(None, 1), ("b", 1)]])
def test_base_snapshot_is_complete_with_or_without_null_keys(
    spark, tmp_path, rows, loaded
):
    batch_table = BatchTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["name"],
        newest_batch_wins,
        batches_beat_loaded=True,
    )
    batch_table.load(rows(*loaded))
    [(_, _, size_bytes)] = json.loads((tmp_path / "_contents" / "0").read_text())
    assert size_bytes == sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
    batch_table.add(0, rows(("c", 2)))
    assert values(batch_table.read()) == [*loaded, ("c", 2)]


def test_partially_written_batch_is_ignored_then_overwritten(spark, tmp_path, rows):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA)
    batch_table.add(0, rows(("a", 1)))
    # Simulate a truncated file left by an interrupted write.
    (tmp_path / "batch_1").mkdir()
    (tmp_path / "batch_1" / "part-00000.parquet").write_bytes(b"PAR1")
    assert values(batch_table.read()) == [("a", 1)]
    batch_table.add(batch_table.next_batch_id(), rows(("a", 2)))
    assert values(batch_table.read()) == [("a", 1), ("a", 2)]


def test_batch_ids_must_increase(spark, tmp_path, rows):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA)
    batch_table.add(5, rows())
    with pytest.raises(ValueError, match="higher batch id"):
        batch_table.add(4, rows())


def test_compaction_preserves_current_and_previous_table_state(spark, tmp_path, rows):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA, ["name"], batches_add_up)
    for batch_id in range(3):
        batch_table.add(batch_id, rows(("a", 10**batch_id)))
    assert batch_table.needs_compacting(2) and not batch_table.needs_compacting(3)
    batch_table.compact()
    assert (values(batch_table.read()), values(batch_table.read(before=2))) == (
        [("a", 111)],
        [("a", 11)],
    )
    assert {Path(file).parent.name for file in batch_table.entries().inputFiles()} == {
        "base_1",
        "batch_2",
    }
    assert batch_table.has_batch(0) and not batch_table.needs_compacting(2)


def test_adding_batch_does_not_access_earlier_batch_directories(
    spark, tmp_path, monkeypatch, rows
):
    BatchTable(spark, str(tmp_path), SCHEMA).add(1_999, rows(("a", 1)))
    # Simulate the directories and manifests left by 2,000 compacted batches.
    for version in range(1, 2_000):
        (tmp_path / f"batch_{version - 1}").mkdir()
        (tmp_path / "_contents" / str(version)).write_text(
            (tmp_path / "_contents" / "0").read_text()
        )
    accessed_paths = []
    original_locate = Folder._locate
    monkeypatch.setattr(
        Folder,
        "_locate",
        lambda folder, *names: accessed_paths.append(folder.path)
        or original_locate(folder, *names),
    )
    reopened_table = BatchTable(spark, str(tmp_path), SCHEMA)
    reopened_table.add(reopened_table.next_batch_id(), rows(("a", 2)))
    assert len(accessed_paths) < 60 and {
        Path(path).name for path in accessed_paths
    } == {"_contents", "batch_2000"}
    assert values(reopened_table.read()) == [("a", 1), ("a", 2)]


def test_lookup_prunes_row_groups_by_key(spark, tmp_path, monkeypatch, set_option):
    monkeypatch.setattr("pawledger.storage.batches._ROW_GROUP_BYTES", 64 * 1024)
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA, looked_up_by="name")
    batch_table.load(
        spark.range(500_000).selectExpr(
            "lpad(id * 7 % 500000, 15, '0') AS name", "id AS amount"
        )
    )
    set_option("spark.sql.adaptive.enabled", False)
    matched_df = batch_table.lookup(
        literal_table(
            spark, [(f"{7:015}",), (f"{350_000:015}",), (None,)], "name string"
        )
    )
    assert sorted(row.amount for row in matched_df.collect()) == [1, 50_000]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000


@pytest.mark.parametrize("name", ["notes.txt", "part-00000.csv"])
def test_overwrite_rejects_paths_with_unrelated_files(tmp_path, rows, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            overwrite_parquet(rows(), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_scratch_scope_removes_only_its_own_directories(spark, rows):
    root = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    outside_df = materialize(rows(("a", 1)), "outside")
    with pytest.raises(ZeroDivisionError), scratch_scope():
        materialize(outside_df, "inside")
        assert list(root.glob("inside-*"))
        raise ZeroDivisionError
    assert not list(root.glob("inside-*"))
    assert values(outside_df) == [("a", 1)]


@pytest.mark.parametrize("lasting", [[], ["output/marts/part-0.parquet"]])
def test_temporary_root_keeps_only_output_after_exit(monkeypatch, tmp_path, lasting):
    exit_handlers, checkpoint_dirs = [], []
    monkeypatch.setattr(atexit, "register", exit_handlers.append)
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    fake_sc = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs and f"{checkpoint_dirs[0]}/session",
    )
    root = Path(shared_root(SimpleNamespace(sparkContext=fake_sc, conf={})))
    for name in [f"sums-{'a1' * 16}/part-0.parquet", *lasting]:
        (root / name).parent.mkdir(parents=True)
        (root / name).touch()

    (cleanup,) = exit_handlers
    cleanup()
    assert list(tmp_path.rglob("*.parquet")) == [root / name for name in lasting]
    assert root.parent.exists() == bool(lasting)


def test_cluster_requires_shared_folder_setting():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_root(
            SimpleNamespace(
                sparkContext=fake_sc, conf={SHARED_FOLDER_SETTING: "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_root(SimpleNamespace(sparkContext=fake_sc, conf={}))
