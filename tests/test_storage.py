"""Tests that tables commit atomically, survive failed writes, and never modify existing files."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.builders import day, lake, trade
from tests.support.compare import get_executed_plan, collect_sorted_tuples
from tradetrail.frames import local_frame
from tradetrail.storage import daily, keyed, scratch
from tradetrail.storage.folders import Folder, VersionedRecord
from tradetrail.storage.scope import KeyScope

MONDAY = day("2026-03-02")
TUESDAY = day("2026-03-03")


def _make_values_df(spark, *rows):
    return local_frame(spark, rows, "id int, part string, value double")


def _parquet_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("*.parquet")
    }


def test_versioned_record_returns_latest_version(spark, tmp_path):
    versioned_record = VersionedRecord(Folder(spark, str(tmp_path / "journal")))
    assert (versioned_record.current(), versioned_record.current_path()) == ({}, None)
    for version in range(1, 20):
        versioned_record.update(
            lambda record: {"version": record.get("version", 0) + 1}
        )
        assert versioned_record.current() == {"version": version}


def test_versioned_record_retries_update_on_write_conflict(spark, tmp_path):
    versioned_record = VersionedRecord(Folder(spark, str(tmp_path)))

    def update_with_conflict(record):
        if not record:
            versioned_record.update(lambda _: {"theirs": 1})
        return record | {"mine": 2}

    assert (
        versioned_record.update(update_with_conflict)
        == versioned_record.current()
        == {"theirs": 1, "mine": 2}
    )


def test_partition_overwrite_does_not_affect_other_partitions_or_open_readers(
    spark, workspace
):
    table = workspace.lake
    table.replace_days(
        lake(spark, trade("old"), trade("old"), trade("kept", "2026-03-03"))
    )
    snapshot_df = table.read()
    original_mtimes = _parquet_mtimes(workspace.folder)
    for _ in range(2):
        table.replace_days(lake(spark, trade("new")))
    assert collect_sorted_tuples(table.read(), "filed_date", "accession_number") == [
        (MONDAY, "new"),
        (TUESDAY, "kept"),
    ]
    assert snapshot_df.count() == 3
    assert original_mtimes.items() <= _parquet_mtimes(workspace.folder).items()


def test_partition_can_be_overwritten_with_no_rows(spark, workspace):
    table = workspace.lake
    table.replace_days(lake(spark, trade()))
    table.replace_days(lake(spark), [MONDAY, TUESDAY])
    assert list(table.days()) == [MONDAY, TUESDAY]
    assert all(
        table.folder_of(*partition).exists() for partition in table.days().items()
    )
    assert (table.read().count(), table.read().dtypes) == (0, lake(spark).dtypes)


def test_failed_and_uncommitted_writes_are_not_visible(spark, workspace):
    table = workspace.lake
    table.replace_days(lake(spark, trade("old")))
    table.stage(lake(spark, trade("staged")))
    with pytest.raises(PySparkException, match="lost"):
        table.replace_days(
            table.read().withColumn("shares", F.raise_error("lost").cast("double"))
        )
    assert collect_sorted_tuples(table.read(), "accession_number") == [("old",)]


def test_date_filter_prunes_partitions(spark, workspace):
    workspace.lake.replace_days(lake(spark, trade(), trade(on="2026-03-03")))
    plan = get_executed_plan(
        workspace.lake.read().filter(F.col("filed_date") == MONDAY)
    )
    assert "PartitionFilters: [isnotnull(filed_date" in plan


def test_large_partition_is_written_by_multiple_tasks(
    spark, workspace, monkeypatch, set_conf
):
    monkeypatch.setattr(daily, "ROWS_PER_TASK", 100)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    workspace.lake.replace_days(lake(spark, *(trade(f"A-{n}") for n in range(4000))))
    assert len(_parquet_mtimes(workspace.folder)) > 1
    assert workspace.lake.read().count() == 4000


def test_sync_writes_only_changed_rows_within_scope(spark, workspace):
    table = workspace.table("values", ["id"])
    table.upsert(
        _make_values_df(
            spark, (1, "a", None), (2, "a", 2.0), (3, "a", 3.0), (4, "b", 4.0)
        )
    )
    source_df = _make_values_df(spark, (1, "a", None), (2, "a", None), (5, "a", 5.0))
    scope = KeyScope.of(source_df.select("part").distinct())
    table.sync(source_df, scope)
    assert collect_sorted_tuples(table.read(), "id", "value") == [
        (1, None),
        (2, None),
        (4, 4.0),
        (5, 5.0),
    ]
    assert collect_sorted_tuples(table.last_changes(), "id", "is_withdrawn") == [
        (2, False),
        (3, True),
        (5, False),
    ]
    table.sync(source_df, scope)
    assert table.last_changes().isEmpty()
    table.upsert(_make_values_df(spark, (3, "c", 0.0)))
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (2,), (3,), (4,), (5,)]


def test_layer_compaction_preserves_rows(spark, workspace, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 3)
    table = workspace.table("values", ["id"])
    for n in range(4):
        table.upsert(_make_values_df(spark, (0, "hot", float(n)), (n + 1, "new", 0.0)))
    assert "Join" not in get_executed_plan(table.read())
    assert collect_sorted_tuples(table.read(), "id", "value") == [
        (0, 3.0),
        *((n + 1, 0.0) for n in range(4)),
    ]
    assert table.last_changes().count() == 2


def test_month_partitioned_table_reads_only_requested_partitions(spark, workspace):
    table = workspace.staged_transactions
    dates = ("2014-05-03", "2026-02-28", "2026-03-02")
    table.replace(lake(spark, *(trade(on=date) for date in dates)))
    table.upsert(lake(spark, trade("newer"), trade("newer", dates[0])))
    march_scope = KeyScope.of(lake(spark, trade()).select("transaction_date"))
    for df in (table.matching(march_scope), table.version().since(day("2026-03-01"))):
        assert collect_sorted_tuples(df, "accession_number") == [("newer",)]
        assert {Path(file).parent.name for file in df.inputFiles()} == {"part=202603"}


def test_commit_metadata_is_stored_with_rows_and_cleared_by_next_write(
    spark, workspace
):
    table = workspace.table("values", ["id"])
    df = _make_values_df(spark, (1, "a", 1.0))
    table.replace(df, {"state": 1})
    table.sync(df, KeyScope(df.select("id")), {"state": 2})
    assert table.note() == {"state": 2}
    table.upsert(df)
    assert table.note() == {}


def test_sync_raises_on_concurrent_write(spark, workspace, monkeypatch):
    table = workspace.table("values", ["id"])
    other_writer = workspace.table("values", ["id"])
    table.upsert(_make_values_df(spark, (1, "first", 0.0)))
    original_matching = table.matching

    def match_after_concurrent_write(scope):
        other_writer.upsert(_make_values_df(spark, (1, "rival", 0.0)))
        return original_matching(scope)

    monkeypatch.setattr(table, "matching", match_after_concurrent_write)
    conflicting_df = _make_values_df(spark, (1, "late", 0.0))
    with pytest.raises(keyed.ConcurrentWriteError):
        table.sync(conflicting_df, KeyScope(conflicting_df.select("id")))
    assert collect_sorted_tuples(other_writer.read(), "part") == [("rival",)]


def test_unused_lists_exactly_the_unreferenced_folders(spark, workspace):
    for df in (
        lake(spark, trade()),
        lake(spark, trade()),
        lake(spark, trade(on="2026-03-03")),
    ):
        workspace.lake.replace_days(df)
        workspace.staged_transactions.replace(df)
    snapshots = [workspace.lake.read(), workspace.staged_transactions.read()]
    referenced_files = {Path(file).name for df in snapshots for file in df.inputFiles()}
    unused = tuple(workspace.unused())
    assert len(unused) == 3
    assert {
        f.name
        for f in _parquet_mtimes(workspace.folder)
        if not str(f).startswith(unused)
    } == referenced_files


def _fake_session(master, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    configured_session = _fake_session(
        master, **{scratch.SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_folder(_fake_session(master))


def test_scratch_cleanup_removes_only_its_own_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "someone-elses").mkdir()
    with scratch.ScratchSpace(spark) as scratch_space:
        saved_df, even_count = scratch_space.save_counting(
            spark.range(5), only=F.col("id") % 2 == 0
        )
        assert (saved_df.count(), even_count) == (5, 3)
    assert not any(tmp_path.rglob("*.parquet"))
    scratch.materialize(spark.range(5))
    scratch.cleanup_scratch_folders(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


def test_save_step_keeps_result_and_removes_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    def run_step(column):
        return scratch.materialize(spark.range(5)).select(column)

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    existing_df = scratch.materialize(spark.range(2))
    scratch_space = scratch.ScratchSpace(spark)
    with pytest.raises(PySparkException):
        scratch_space.save_step(lambda: run_step("missing"))
    result_df = scratch_space.save_step(lambda: run_step("id"))
    referenced_files = {
        Path(file).name for df in (existing_df, result_df) for file in df.inputFiles()
    }
    assert {file.name for file in tmp_path.rglob("*.parquet")} == referenced_files
    assert (existing_df.count(), result_df.count()) == (2, 5)


def _shuffle_files(spark):
    folders = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*")
    }


@pytest.mark.parametrize("bucketed", [False, True])
def test_save_cleans_up_shuffle_files(spark, bucketed):
    existing_files = _shuffle_files(spark)
    scratch_space = scratch.ScratchSpace(spark)
    counts_df = spark.range(100).groupBy((F.col("id") % 5).alias("key")).count()
    saved_df = (
        scratch_space.save_bucketed(counts_df, ["key"])
        if bucketed
        else scratch_space.save(counts_df)
    )
    deadline = time.monotonic() + 5
    while _shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not _shuffle_files(spark) - existing_files
    assert sorted(saved_df.collect()) == [(key, 20) for key in range(5)]


@pytest.mark.parametrize("chosen", [None, "false"])
def test_materialize_restores_shuffle_cleanup_setting(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(scratch.SHUFFLE_CLEANUP_SETTING, chosen)
    scratch.materialize(session.range(1))
    with pytest.raises(PySparkException):
        scratch.materialize(session.range(1).select("id", "id"))
    assert session.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) == chosen
