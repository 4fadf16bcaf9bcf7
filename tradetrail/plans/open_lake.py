"""Publish the lake as plain Parquet at stable paths, for tools that can't read its journal.

    <output_dir>/filed_date=2026-06-01/part-00000.parquet
    <output_dir>/status.json

When a partition is rewritten, its files are replaced one at a time, each atomically. Paths are
never deleted: if a partition needs fewer files than before, the extra files are left with no rows.
"""

import datetime as dt
import json
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import run_concurrently, local_frame
from tradetrail.plans.lake import aggregate_partitions
from tradetrail.schemas import LAKE_SCHEMA
from tradetrail.storage.daily import DAY, TableSnapshot, write_daily_partitions
from tradetrail.storage.folders import Folder, VersionedRecord
from tradetrail.storage.freshness import STATUS_FILE, serialize_public_status
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.storage.workspace import Workspace


def publish_lake(workspace: Workspace, output_dir: Folder) -> list[dt.date]:
    """Sync the lake and freshness record to `output_dir` and return the updated partition dates.

    Partitions are marked as published only once all are written, so an interrupted run is safe to
    retry. Raises `FileExistsError` if `output_dir` is neither empty nor a published lake.
    """
    journal = VersionedRecord(output_dir / "_published")
    if not journal.current() and output_dir.names():
        raise FileExistsError(
            f"{output_dir.path} is neither empty nor a published lake"
        )
    published = journal.update(lambda existing: existing or {"writes": {}})["writes"]

    # Read freshness first: a partition is always committed before the record that references it.
    freshness = workspace.freshness.record()
    days = workspace.lake.days()
    write_ids = {str(day): metadata["write"] for day, metadata in days.items()}
    stale = sorted(
        day for day in write_ids | published if write_ids.get(day) != published.get(day)
    )
    changed_days = [dt.date.fromisoformat(day) for day in stale]
    if changed_days:
        journal.update(
            lambda _: {"writes": published | dict.fromkeys(stale, "unfinished")}
        )
        changed_df = workspace.lake.read(
            {day: days[day] for day in changed_days if day in days}
        )
        _overwrite_partitions(output_dir, changed_df, changed_days)
        journal.update(lambda _: {"writes": write_ids})
    if freshness and freshness[DAY] >= _read_status(output_dir).get("partition", ""):
        output_dir.put_text(STATUS_FILE, serialize_public_status(freshness))
    return changed_days


def _overwrite_partitions(
    output_dir: Folder, df: DataFrame, days: list[dt.date]
) -> None:
    """Overwrite partitions, staging files under `output_dir` so that moving them copies no data."""
    with ScratchSpace(output_dir.spark, within=output_dir) as scratch:
        get_empty_parquet = write_daily_partitions(df, scratch.folder, days)

        def replace_partition(name: str) -> None:
            staging_dir = scratch.folder / name
            target_dir = output_dir / name
            target_dir.create()
            for i, (staged_file, _) in enumerate(
                zip_longest(staging_dir.names(), target_dir.names())
            ):
                filename = f"part-{i:05d}.parquet"
                if staged_file:
                    target_dir.put_file(filename, staging_dir / staged_file)
                else:
                    target_dir.put_bytes(filename, get_empty_parquet())

        run_concurrently(
            output_dir.spark,
            *(partial(replace_partition, f"{DAY}={day}") for day in days),
        )


def _read_status(output_dir: Folder) -> dict:
    return (
        json.loads(output_dir.read_text(STATUS_FILE))
        if (output_dir / STATUS_FILE).exists()
        else {}
    )


def audit_published_partitions(output_dir: Folder) -> DataFrame:
    """Return each published partition's statistics and reported status, using only public paths."""
    partition_dirs = [
        n
        for n in output_dir.names()
        if n.startswith(f"{DAY}=") and (output_dir / n).names()
    ]
    df = local_frame(output_dir.spark, [], LAKE_SCHEMA)
    if partition_dirs:
        reader = output_dir.spark.read.schema(LAKE_SCHEMA).option(
            "basePath", output_dir.path
        )
        df = reader.parquet(*((output_dir / name).path for name in partition_dirs))
    days = {
        dt.date.fromisoformat(name.removeprefix(f"{DAY}=")): {}
        for name in partition_dirs
    }
    status = _read_status(output_dir)
    is_status_partition = F.col(DAY) == F.lit(status.get("partition")).cast("date")
    return aggregate_partitions(
        TableSnapshot(days, df),
        F.count("*").alias("row_count"),
        F.count_distinct("accession_number").alias("filings"),
        F.sum("shares").alias("total_shares"),
    ).withColumns(
        {
            "status_rows": F.when(is_status_partition, status.get("rows")).cast(
                "bigint"
            ),
            "status_skip_rate": F.when(
                is_status_partition, status.get("skip_rate")
            ).cast("double"),
        }
    )
