"""Dated backups of all stored data. Backups are registered once verified, and restores are exact.

<backups>/copies/<date>_<id>/   a copy of the workspace, with digests of the source data
<backups>/catalogue/            the list of verified, retained copies
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.frames import run_concurrently, create_dates_df, local_frame, union_all
from tradetrail.plans.lake import aggregate_partitions
from tradetrail.storage.daily import DAY, DailyPartitionedTable, TableSnapshot
from tradetrail.storage.folders import (
    Folder,
    VersionedRecord,
    Record,
    generate_unique_name,
)
from tradetrail.storage.keyed import TableVersion
from tradetrail.storage.scratch import skip_partition_sort
from tradetrail.storage.workspace import Workspace

log = logging.getLogger(__name__)

RETENTION = dt.timedelta(days=35)

_DIGESTS = "digests.json"
_SUMS = ["first_sum", "second_sum"]

# Datasets in the restore report, mapped to (table, date column, amount column).
_CONTROLS = {
    "lake": ("lake", DAY, "shares"),
    "partitions": ("partitions", DAY, None),
    "market": ("market_closes", "observation_date", "close_level"),
    "insider_flows": ("insider_flows", "transaction_date", "buy_value"),
    "owner_transactions": ("owner_transactions", "transaction_date", "gross_value"),
    "ingest_status": ("ingest_status", DAY, "filings_attempted"),
    "freshness_record": ("freshness", DAY, "filings_attempted"),
}


class CorruptBackupError(RuntimeError):
    """Raised when a copy differs from the backed-up data or is internally inconsistent."""


def copy_lake(source: TableSnapshot, target: DailyPartitionedTable) -> None:
    """Overwrite `target` with the source's partitions and their metadata, including empty ones."""
    with skip_partition_sort(target.spark):
        staged = target.stage(source.rows, source.days, is_arranged=True)
    target.commit(
        {day: source.days[day] | metadata for day, metadata in staged.items()},
        only=True,
    )


def _content_checksums(columns: list[str]) -> list[Column]:
    """Return aggregates for the row count and order-independent checksums of `columns`.

    Row hashes are summed, so duplicates affect the result and no rows need to be shuffled. Spark's
    hash ignores nulls, so each column's null indicator is hashed too.
    """
    hash_inputs = [*map(F.col, columns), *map(F.isnull, columns)]
    checksums = [
        F.sum(F.xxhash64(F.lit(s), *hash_inputs).cast("decimal(28)")).alias(s)
        for s in _SUMS
    ]
    return [F.count("*").alias("row_count"), *checksums]


def _fingerprint() -> Column:
    return F.sha2(F.concat_ws(":", "row_count", *_SUMS), 256).alias("fingerprint")


def compute_partition_fingerprints(lake: TableSnapshot) -> DataFrame:
    """Return each partition's `row_count` and order-independent content `fingerprint`."""
    checksums_df = aggregate_partitions(
        lake, *_content_checksums(lake.rows.drop(DAY).columns)
    )
    return checksums_df.select(DAY, "row_count", _fingerprint())


@dataclass(frozen=True)
class WorkspaceSnapshot:
    """A point-in-time snapshot of all named tables in a workspace."""

    lake: TableSnapshot
    tables: Mapping[str, TableVersion]
    freshness: Record

    @classmethod
    def of(cls, workspace: Workspace) -> WorkspaceSnapshot:
        """Re-read until two consecutive reads match, so the snapshot never spans a commit."""

        def read_state() -> tuple:
            tables = {
                name: t.version()
                for name, t in workspace.tables().items()
                if t.exists()
            }
            return workspace.lake.days(), tables, workspace.freshness.record()

        state = read_state()
        while (latest_state := read_state()) != state:
            state = latest_state
        days, tables, freshness = state
        return cls(TableSnapshot(days, workspace.lake.read(days)), tables, freshness)

    def copy_to(self, target: Workspace) -> None:
        """Overwrite `target`, including any newer data, with this snapshot. Safe to retry."""
        copy_lake(self.lake, target.lake)
        target_lake_state = TableSnapshot(target.lake.days(), self.lake.rows).state()

        def copy_table(name: str) -> None:
            table = target.tables()[name]
            version = self.tables.get(name)
            if version is None:
                table.forget()
            else:
                is_current = version.note == self.lake.state()
                table.replace(
                    version.read(),
                    target_lake_state if is_current else None,
                    is_arranged=True,
                )

        with skip_partition_sort(target.spark):
            run_concurrently(
                target.spark, *(partial(copy_table, name) for name in target.tables())
            )
        target.freshness.reset(self.freshness)

    def digests(self) -> Record:
        """Return row counts and fingerprints per table and partition, plus the freshness record."""

        def digest_lake() -> Record:
            return {
                str(day): digest
                for day, *digest in compute_partition_fingerprints(self.lake).collect()
            }

        def digest_table(df: DataFrame) -> list:
            checksums_df = df.agg(*_content_checksums(df.columns))
            return list(checksums_df.select("row_count", _fingerprint()).first())

        table_tasks = [
            partial(digest_table, version.read()) for version in self.tables.values()
        ]
        results = run_concurrently(
            self.lake.rows.sparkSession, digest_lake, *table_tasks
        )
        return dict(zip(["lake", *self.tables], results), freshness=self.freshness)


class VerificationResult(NamedTuple):
    """The expected digests from the source and the actual digests read back from the copy."""

    expected: Record
    found: Record

    def damaged(self) -> list[str]:
        names = self.expected.keys() | self.found.keys()
        return sorted(
            name for name in names if self.expected.get(name) != self.found.get(name)
        )

    def raise_on_damage(self) -> None:
        if self.damaged():
            raise CorruptBackupError(f"not as backed up: {', '.join(self.damaged())}")

    def partitions(self, spark: SparkSession) -> DataFrame:
        """Return one row per partition in either lake, with `is_intact` true if digests match."""
        expected = self.expected["lake"]
        actual = self.found["lake"]
        missing = [None, None]
        pairs = [
            (day, expected.get(day, missing), actual.get(day, missing))
            for day in expected | actual
        ]
        return local_frame(
            spark,
            [
                (dt.date.fromisoformat(day), old[0], *new, old == new)
                for day, old, new in pairs
            ],
            f"{DAY} date, source_rows bigint, restored_rows bigint, fingerprint string,"
            " is_intact boolean",
        )


class Backups:
    """A folder of backups, with a catalogue of those that are verified and retained."""

    def __init__(self, folder: Folder):
        self._copies = folder / "copies"
        self._catalogue = VersionedRecord(folder / "catalogue")

    def take(
        self,
        workspace: Workspace,
        today: dt.date | None = None,
        rehearsal: Workspace | None = None,
    ) -> VerificationResult:
        """Back up the workspace and verify the copy, via a test restore into `rehearsal` if given.

        Only a verified copy is registered for `today` and expires backups older than `RETENTION`.
        """
        today = today or dt.datetime.now(dt.UTC).date()
        name = f"{today}_{generate_unique_name()}"
        source = WorkspaceSnapshot.of(workspace)
        backup = Workspace(workspace.spark, (self._copies / name).path)
        _, expected = run_concurrently(
            workspace.spark, partial(source.copy_to, backup), source.digests
        )
        backup.folder.add_text(_DIGESTS, json.dumps(expected))
        if rehearsal:
            WorkspaceSnapshot.of(backup).copy_to(rehearsal)
        verification = VerificationResult(
            expected, WorkspaceSnapshot.of(rehearsal or backup).digests()
        )

        def register_and_prune(catalogue: Record) -> Record:
            retained = {
                day: entry
                for day, entry in catalogue.items()
                if day >= str(today - RETENTION)
            }
            return retained | {str(today): name}

        if verification.damaged():
            log.error(
                "backup %s doesn't count; damaged: %s", name, verification.damaged()
            )
        else:
            self._catalogue.update(register_and_prune)
        return verification

    def dates(self) -> list[dt.date]:
        return sorted(dt.date.fromisoformat(day) for day in self._catalogue.current())

    def restore(self, backup_date: dt.date, target: Workspace) -> DataFrame:
        """Overwrite `target` with a backup and return the control totals of the restored data.

        Raises `CorruptBackupError` on any mismatch. Corruption in the backup itself is detected
        before `target` is modified. Previous data in `target` is left unreferenced, not deleted.
        """
        folder = self._copies / self._catalogue.current()[str(backup_date)]
        backup = WorkspaceSnapshot.of(Workspace(target.spark, folder.path))
        expected = json.loads(folder.read_text(_DIGESTS))
        VerificationResult(expected, backup.digests()).raise_on_damage()
        backup.copy_to(target)
        verification = VerificationResult(
            expected, WorkspaceSnapshot.of(target).digests()
        )
        verification.raise_on_damage()

        record = verification.found["freshness"]
        if (
            record
            and verification.found["lake"].get(record[DAY], [None])[0]
            != record["row_count"]
        ):
            raise CorruptBackupError(
                f"the freshness record miscounts the rows of {record[DAY]}"
            )
        return compute_control_totals(target, verification)

    def released(self) -> list[str]:
        """List folders no retained backup references. Deletion is left to the storage owner."""
        return self._copies.paths_other_than(self._catalogue.current().values())


def compute_control_totals(
    workspace: Workspace, verification: VerificationResult
) -> DataFrame:
    """Return each main dataset's row count, latest date and total for manual restore checks."""
    snapshot = WorkspaceSnapshot.of(workspace)
    spark = workspace.spark
    tables = {name: version.read() for name, version in snapshot.tables.items()} | {
        "lake": snapshot.lake.rows,
        "partitions": create_dates_df(spark, snapshot.lake.days),
        "freshness": workspace.freshness.read(),
    }

    def compute_totals(
        dataset: str, table: str, date_col: str, amount_col: str | None
    ) -> DataFrame:
        if table not in tables:
            tables[table], amount_col = create_dates_df(spark, [], date_col), None
        return tables[table].agg(
            F.lit(dataset).alias("dataset_name"),
            F.count("*").alias("row_count"),
            F.max(date_col).alias("through_date"),
            (F.sum(amount_col) if amount_col else F.lit(None))
            .cast("double")
            .alias("control_total"),
            F.lit(table not in verification.damaged()).alias("is_intact"),
        )

    return union_all(
        compute_totals(dataset, *spec) for dataset, spec in _CONTROLS.items()
    )
