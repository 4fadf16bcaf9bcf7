"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradetrail.storage.folders import Folder, generate_unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# By default Spark assigns at most 32 input files to a task.
OPEN_FILES = 40

# Subfolder for everything that this process writes to the shared folder.
_RUN = f"tradetrail-{generate_unique_name()}"

# Parent of the scratch folders that this thread creates inside `ScratchSpace.save_step`.
_step_folder: ContextVar[Folder | None] = ContextVar("step_folder", default=None)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback directory, created once and deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tradetrail-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a uniquely named scratch folder under the shared folder."""
    parent = _step_folder.get() or Folder(spark, shared_folder(spark)) / _RUN
    return parent / generate_unique_name()


def cleanup_scratch_folders(spark: SparkSession) -> None:
    """Delete this process's scratch folders. Call only after all results have been read."""
    _delete_folder(Folder(spark, shared_folder(spark)) / _RUN)


def _delete_folder(folder: Folder) -> None:
    folder.file_system.delete(folder.location, True)


@contextmanager
def _with_default_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    is_unset = spark.conf.get(setting, None) is None
    if is_unset:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(setting)


def skip_partition_sort(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output file writers, unless the session already configures them.

    Otherwise Spark sorts and spills each task's rows by partition, even if they are already sorted.
    """
    return _with_default_conf(spark, OPEN_FILES_SETTING, str(OPEN_FILES))


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each write, unless the session already configures it.

    The files are never read again, but would otherwise remain until garbage collection and
    accumulate on executor disks over the steps of a job.
    """
    return _with_default_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


class ScratchSpace:
    """A per-job folder for intermediate tables, deleted on exit when used as a context manager.

    It is created in the shared folder, or as a hidden subfolder of `within` if given.
    """

    def __init__(self, spark: SparkSession, within: Folder | None = None):
        self.folder = (
            within / f"_drafts-{generate_unique_name()}"
            if within
            else create_scratch_folder(spark)
        )

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to Parquet and read them back.

        This truncates the lineage, frees upstream shuffle files, and gives the planner an accurate
        size for broadcast decisions.
        """
        path = (self.folder / generate_unique_name()).path
        with _enable_shuffle_cleanup(rows.sparkSession):
            rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def save_bucketed(
        self, rows: DataFrame, key: Sequence[str], **options: str
    ) -> DataFrame:
        """Like `save`, but bucket by `key` so that joins and aggregations on it avoid a shuffle.

        There is one bucket per shuffle partition, so input already shuffled on `key` writes one
        file per bucket. Spark stores bucketing in the catalog, but needs it only for planning.
        """
        spark = rows.sparkSession
        name = f"scratch_{generate_unique_name()}"
        limits = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        writer = rows.write.bucketBy(
            min(int(spark.conf.get(limit)) for limit in limits), *key
        )
        with _enable_shuffle_cleanup(spark):
            writer.saveAsTable(
                name, "parquet", path=(self.folder / name).path, **options
            )
        try:
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")

    def save_counting(
        self, rows: DataFrame, only: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like `save`, but also count all rows, or those matching `only`, during the write."""
        observation = Observation()
        condition = F.lit(True) if only is None else only
        return (
            self.save(rows.observe(observation, F.count_if(condition).alias("rows"))),
            observation.get["rows"],
        )

    def save_step(self, step: Callable[[], DataFrame]) -> DataFrame:
        """Save the result of `step`, then delete its scratch folders, even on failure."""
        with ScratchSpace(self.folder.spark) as step_scratch:
            token = _step_folder.set(step_scratch.folder)
            try:
                return self.save(step())
            finally:
                _step_folder.reset(token)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        _delete_folder(self.folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Save `rows` so that a lazy result can still read them after the calling function returns."""
    return ScratchSpace(rows.sparkSession).save(rows)
