"""Storage layout for all job outputs, under one root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradetrail.schemas import GRAIN_KEY, ISSUER_DAY_KEY, LAKE_SCHEMA, LINE_KEY
from tradetrail.storage.daily import DailyPartitionedTable
from tradetrail.storage.folders import PARQUET_OPTIONS, Folder
from tradetrail.storage.freshness import FreshnessTracker
from tradetrail.storage.keyed import KeyedTable
from tradetrail.storage.scratch import create_scratch_folder

# Runs of duplicates compress better with plain encoding, so only dictionary-encode filter columns.
_LAKE_PARQUET_OPTIONS = PARQUET_OPTIONS | {
    "parquet.enable.dictionary#issuer_cik": "true",
    "parquet.enable.dictionary#transaction_code": "true",
    "parquet.enable.dictionary#transaction_date": "true",
}


class Workspace:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, str(root))

        # Most readers need only buys and sales, so sorting by code lets them skip other pages.
        # Keeping a filing's lines next to their duplicates also compresses very well.
        sort_cols = [
            "transaction_code",
            "issuer_cik",
            "accession_number",
            "transaction_seq",
        ]
        self.lake = DailyPartitionedTable(
            self.folder / "lake", LAKE_SCHEMA, sort_cols, options=_LAKE_PARQUET_OPTIONS
        )
        self.market_closes = self.table("market_closes")

        self.freshness = FreshnessTracker(self.folder / "freshness")
        self.ingest_status = self.table("ingest_status", ["filed_date"])
        self.rejected_indexes = self.table("rejected_indexes", ["fetch_id"])
        self.skipped_filings = self.table("skipped_filings", ["line_id"])
        self.quarantine = self.table("quarantine", ["document_id"])
        self.refused_downloads = self.table("refused_downloads", ["download_id"])

        date_col = "transaction_date"
        self.staged_transactions = self.table(
            "staged_transactions", GRAIN_KEY, date_col
        )
        self.insider_flows = self.table("insider_flows", ISSUER_DAY_KEY, date_col)
        self.owner_transactions = self.table(
            "owner_transactions", [*ISSUER_DAY_KEY, *LINE_KEY], date_col
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Workspace:
        """Create an empty scratch workspace for runs that must not modify real data."""
        return cls(spark, create_scratch_folder(spark).path)

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.folder / name, key, partition_by)

    def tables(self) -> dict[str, KeyedTable]:
        """Return the workspace's predefined tables by name, excluding the lake."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, KeyedTable)
        }

    def unused(self) -> list[str]:
        """List the superseded folders of the predefined tables, including the lake.

        Jobs never delete these, since readers may still reference them.
        """
        return [
            path
            for table in [self.lake, *self.tables().values()]
            for path in table.unused()
        ]
