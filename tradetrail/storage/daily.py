"""A table partitioned by filed date, with atomic overwrites of whole partitions.

    <table>/data/write=<id>/filed_date=2026-06-01/part-*
    <table>/journal/0000000007.json
    <table>/current.txt

Rows are staged in a new `write=` folder, then committed by a single journal entry that points their
partitions at it. Writes are atomic, an interrupted job leaves the table unchanged, and data files
from earlier runs are never modified. Spark's dynamic partition overwrite gives none of these
guarantees and cannot truncate a partition. For tools that can't read the journal, `current.txt`
is a manifest of the committed partition folders.
"""

import datetime as dt
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetrail.frames import local_frame
from tradetrail.storage.bundles import repartition_bundled
from tradetrail.storage.folders import (
    Folder,
    VersionedRecord,
    Record,
    generate_unique_name,
)
from tradetrail.storage.scratch import ScratchSpace

DAY = "filed_date"
CURRENT_FOLDERS = "current.txt"

# A daily partition with more rows than this is split across several tasks and files.
ROWS_PER_TASK = 2_000_000

# Smaller partitions share a task, up to about this many rows, which it can sort without spilling.
# Writes with more rows than this are shuffled as compressed bundles.
ROWS_PER_SORT = 500_000


class TableSnapshot(NamedTuple):
    """A point-in-time view of a table's partitions and their rows."""

    days: Mapping[dt.date, Record]
    rows: DataFrame

    def state(self) -> Record:
        """Return the metadata that identifies this snapshot, for derived tables to record."""
        return {str(day): metadata for day, metadata in self.days.items()}


def write_daily_partitions(
    rows: DataFrame,
    target: Folder,
    days: Iterable[dt.date],
    file_format: str = "parquet",
    **options: str,
) -> Callable[[], bytes]:
    """Write one partition per date in `rows` or `days`. Empty partitions get a zero-row file.

    Returns a function that provides the bytes of a zero-row file.
    """

    def build_writer(df: DataFrame) -> DataFrameWriter:
        return df.write.format(file_format).options(**options)

    @cache
    def get_empty_file_bytes() -> bytes:
        with ScratchSpace(target.spark) as scratch:
            build_writer(rows.drop(DAY).limit(0)).save(scratch.folder.path)
            return scratch.folder.read_bytes(scratch.folder.names()[0])

    build_writer(rows).partitionBy(DAY).save(target.path)
    for name in {f"{DAY}={day}" for day in days}.difference(target.names()):
        (target / name).put_bytes(f"part-empty.{file_format}", get_empty_file_bytes())
    return get_empty_file_bytes


class DailyPartitionedTable:
    """A table partitioned by filed date. `sort_by` orders the rows within each file."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = folder.spark
        self.schema = schema
        self._folder = folder
        self._data = folder / "data"
        self._journal = VersionedRecord(folder / "journal")
        self._sort_by = sort_by
        self._format = file_format
        self._options = dict(options or {})

    def days(self) -> dict[dt.date, Record]:
        """Return the commit metadata of every partition by date, including empty partitions."""
        return {
            dt.date.fromisoformat(day): metadata
            for day, metadata in self._journal.current().items()
        }

    def folder_of(self, day: dt.date, metadata: Record) -> Folder:
        return self._data / f"write={metadata['write']}" / f"{DAY}={day}"

    def read(self, days: Mapping[dt.date, Record] | None = None) -> DataFrame:
        """Read all current partitions, or a subset of `days()`, isolated from later writes."""
        days = self.days() if days is None else days
        if not days:
            return local_frame(self.spark, [], self.schema)
        return (
            self.spark.read.format(self._format)
            .schema(self.schema)
            .options(basePath=self._data.path, **self._options)
            .load(
                [self.folder_of(day, metadata).path for day, metadata in days.items()]
            )
            .select(*self.schema.names)
        )

    def snapshot(self) -> TableSnapshot:
        days = self.days()
        return TableSnapshot(days, self.read(days))

    def stage(
        self, rows: DataFrame, days: Iterable[dt.date] = (), is_arranged: bool = False
    ) -> dict[dt.date, Record]:
        """Stage a new partition for each date in `rows` or `days`, to be published by `commit`.

        Rows are first repartitioned by day, which costs an extra scan of the date column. Set
        `is_arranged` to skip that shuffle when they come directly from another table of this type.
        """
        metadata = {"write": f"w{generate_unique_name()}"}
        target = self._data / f"write={metadata['write']}"
        rows = rows.select(*self.schema.names)
        if not is_arranged:
            rows = self._arranged_by_day(rows).sortWithinPartitions(DAY, *self._sort_by)
        write_daily_partitions(rows, target, days, self._format, **self._options)
        written_days = (name.removeprefix(f"{DAY}=") for name in target.names())
        return {dt.date.fromisoformat(day): dict(metadata) for day in written_days}

    def commit(self, staged: Mapping[dt.date, Record], only: bool = False) -> None:
        """Publish staged partitions. If `only` is set, drop all other partitions from the table."""
        staged_metadata = {
            day.isoformat(): metadata for day, metadata in staged.items()
        }

        def apply_staged(current: Record) -> Record:
            return dict(
                sorted((staged_metadata if only else current | staged_metadata).items())
            )

        state = self._journal.update(apply_staged)
        manifest_lines = (
            f"data/write={metadata['write']}/{DAY}={day}\n"
            for day, metadata in state.items()
        )
        self._folder.put_text(CURRENT_FOLDERS, "".join(manifest_lines))

    def replace_days(self, rows: DataFrame, days: Iterable[dt.date] = ()) -> None:
        """Overwrite the partitions in `rows`, and truncate those in `days` that get no rows."""
        self.commit(self.stage(rows, days))

    def unused(self) -> list[str]:
        """Return the write folders that no current partition references."""
        return self._data.paths_other_than(
            f"write={metadata['write']}" for metadata in self.days().values()
        )

    def _arranged_by_day(self, rows: DataFrame) -> DataFrame:
        counts_df = rows.groupBy(DAY).count()
        day_count, max_rows, total_rows = counts_df.agg(
            F.count("*"), F.max("count"), F.sum("count")
        ).first()
        if not day_count:
            return rows
        if max_rows > ROWS_PER_TASK:
            return rows.hint("rebalance", DAY)
        # Rebalancing is based on byte size and would assign hundreds of small files to one task.
        parallelism = min(day_count, self.spark.sparkContext.defaultParallelism)
        if total_rows <= ROWS_PER_SORT:
            return rows.repartition(parallelism, DAY)
        task_waves = math.ceil(total_rows / ROWS_PER_SORT / parallelism)
        return repartition_bundled(rows, task_waves * parallelism, DAY, self._sort_by)
