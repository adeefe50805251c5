import datetime as dt
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from casetide.storage import table as table_module
from casetide.storage.files import Folder
from casetide.storage.keyed import KeyedTable
from casetide.storage.published import PublishedTable, IncompleteTableError
from casetide.storage.scratch import materialize, scratch_scope, get_shared_dir
from casetide.storage.table import Table

PARTITION_EXPR = "cast(id div 10 as string)"


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def clock(monkeypatch):
    """Patch the table module with a fake clock whose ``now`` attribute is the time in seconds."""
    fake_clock = SimpleNamespace(now=1e9, time=lambda: fake_clock.now)
    monkeypatch.setattr(table_module, "time", fake_clock)
    return fake_clock


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert ids(Table(spark, str(tmp_path), "id bigint").read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replaying_latest_batch_is_idempotent(spark, tmp_path):
    for batch_id in ("first", "second", "second"):
        Table(spark, str(tmp_path)).append(spark.range(1), batch_id)
    table = Table(spark, str(tmp_path))
    assert (ids(table.read()), table.batches()) == ([0, 0], ["first", "second"])


def test_interrupted_write_preserves_previous_version_and_reader_snapshots(
    spark, tmp_path, stop_before_publishing
):
    table = Table(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    stop_before_publishing("numbers")
    with pytest.raises(InterruptedError):
        table.replace(spark.range(5))
    assert (ids(table.read()), len(table.unused_folders())) == ([0, 1], 1)
    table.replace(spark.range(3))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [0, 1, 2])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint", expr(PARTITION_EXPR))
    table.replace(spark.range(8, 12))
    unaffected_dir, affected_dir = table.folders()
    table.merge(spark.range(11, 13), lambda df: df.distinct())
    assert unaffected_dir in table.folders() and affected_dir not in table.folders()
    assert (ids(table.read()), ids(table.read(["1", "absent"]))) == (
        [8, 9, 10, 11, 12],
        [10, 11, 12],
    )


def test_compaction_preserves_rows_and_latest_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition=expr(PARTITION_EXPR))
    for start in (0, 1, 2, 10):
        table.append(spark.range(start, start + 1), str(start))
    table.compact(most_folders=2)
    assert (ids(table.read()), len(table.folders()), table.is_at("10")) == (
        [0, 1, 2, 10],
        2,
        True,
    )


def test_writer_deletes_only_its_own_expired_files(spark, tmp_path, clock):
    previous_writer = Table(spark, str(tmp_path))
    previous_writer.replace(spark.range(1))
    written_dirs = previous_writer.folders()
    table = Table(spark, str(tmp_path), retention=dt.timedelta(hours=1))
    for _ in range(3):
        clock.now += 3600
        table.replace(spark.range(1))
        written_dirs += table.folders()
    assert [Path(directory).exists() for directory in written_dirs] == [
        True,
        False,
        True,
        True,
    ]
    assert table.unused_folders() == written_dirs[:1]


def test_snapshot_stays_readable_across_writes_within_retention_period(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    for _ in range(22):
        table.replace(spark.range(0, 1, 1, 1))
    assert (ids(snapshot_df), table.unused_folders()) == ([0, 1], [])


def test_tracks_all_applied_batches_without_storing_each_numeric_id(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in ("by name", "7", "50000"):
        table.append(spark.range(1), batch_id)
    assert all(map(table.has_applied, ("by name", "7", "50000")))
    assert not any(map(table.has_applied, ("50001", "other")))
    assert table.batches() == ["by name"]


def test_keyed_table_directory_count_stays_bounded_across_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MOST_FOLDERS", 3)
    for batch_id in range(10):
        table = KeyedTable(spark, str(tmp_path), "id bigint, batch int", ["id"])
        table.upsert(
            spark.range(batch_id // 5, 2).withColumn("batch", lit(batch_id)),
            str(batch_id),
        )
        assert len(table.changes.folders()) <= 3
    assert sorted(map(tuple, table.read().collect())) == [(0, 4), (1, 9)]
    assert table.changes.read().count() == 2


def test_writes_one_file_per_small_partition_regardless_of_input_partitioning(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition=expr(PARTITION_EXPR))
    table.replace(spark.range(30).repartition(8))
    assert len(table.read().inputFiles()) == 3


def test_published_path_contains_only_current_rows_and_preserves_unrelated_files(
    spark, tmp_path, stop_before_publishing
):
    table_dir = tmp_path / "numbers"
    table = PublishedTable(spark, str(table_dir))
    table.replace(spark.range(0, 40, 1, 4))
    (table_dir / "_notes.txt").write_text("not ours")
    stop_before_publishing("numbers", passes=1)
    with pytest.raises(InterruptedError):
        table.replace(spark.range(50, 54, 1, 2))
    for _ in range(2):
        table.replace(spark.range(50, 54, 1, 2))
    assert pq.read_table(table_dir)["id"].to_pylist() == [50, 51, 52, 53]
    assert (table_dir / "_notes.txt").exists() and len(
        list(table_dir.glob("*.parquet"))
    ) == 4
    assert list(tmp_path.iterdir()) == [table_dir]


def test_partially_published_table_rejects_reads_until_rerun(
    spark, tmp_path, stop_before_publishing
):
    table = PublishedTable(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(0, 40, 1, 4))
    stop_before_publishing("numbers", passes=3)
    with pytest.raises(InterruptedError):
        table.replace(spark.range(100, 140, 1, 4))
    assert pq.read_table(tmp_path / "numbers")["id"].to_pylist() == [
        *range(100, 120),
        *range(20, 40),
    ]
    with pytest.raises(IncompleteTableError):
        table.read()
    table.replace(spark.range(100, 140, 1, 4))
    assert ids(table.read()) == list(range(100, 140))


def test_write_text_overwrites_files_only_on_request_and_never_directories(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("notes/a.txt", "één")
    for name, replace in (("notes/a.txt", False), ("notes", True)):
        with pytest.raises(FileExistsError):
            folder.write_text(name, "other", replace)
    assert folder.read_text("notes/a.txt") == "één"
    folder.write_text("notes/a.txt", "a longer text", replace=True)
    assert (folder.read_text("notes/a.txt"), folder.names("notes")) == (
        "a longer text",
        ["a.txt"],
    )


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    def get_first_file_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_first_file_path(materialize(spark.range(1), "outside"))
    with scratch_scope(spark):
        scoped_path = get_first_file_path(materialize(spark.range(1), "inside"))
        assert (
            scoped_path.is_relative_to(urlparse(get_shared_dir(spark)).path)
            and scoped_path.exists()
        )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
