"""The public data freshness record: counters for the lake's latest partition, stored as JSON."""

import datetime as dt
import json

from pyspark.sql import DataFrame, Row

from tradetrail.frames import local_frame
from tradetrail.storage.folders import Folder, VersionedRecord, Record

COUNTERS = ["row_count", "filings_attempted", "unparseable_filings", "skip_rate"]

# Exposes the record at a stable path for badges and monitors.
STATUS_FILE = "status.json"

_STATUS_FIELD_NAMES = {"filed_date": "partition", "row_count": "rows"}
_SCHEMA = (
    "filed_date date, row_count bigint, filings_attempted bigint, unparseable_filings bigint,"
    " skip_rate double, written_at timestamp"
)


def serialize_public_status(record: Record) -> str:
    return json.dumps(
        {_STATUS_FIELD_NAMES.get(name, name): value for name, value in record.items()}
    )


class FreshnessTracker:
    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._folder = folder
        self._journal = VersionedRecord(folder)

    def offer(self, *daily_stats: Row) -> None:
        """Record the counters of the latest day in `daily_stats`, unless a later day is stored.

        A backfill therefore can't move the record backwards, while a rerun refreshes it.
        """
        if not daily_stats:
            return
        latest_stats = max(daily_stats, key=lambda stats: stats["filed_date"])
        candidate = {
            "filed_date": latest_stats["filed_date"].isoformat(),
            **{name: latest_stats[name] for name in COUNTERS},
            "written_at": dt.datetime.now(dt.UTC).isoformat(timespec="seconds"),
        }

        def select_latest(stored: Record) -> Record:
            return (
                stored
                if stored and stored["filed_date"] > candidate["filed_date"]
                else candidate
            )

        self._folder.put_text(
            STATUS_FILE, serialize_public_status(self._journal.update(select_latest))
        )

    def record(self) -> Record:
        """Return the current record, which is empty until the first partition is written."""
        return self._journal.current()

    def reset(self, record: Record) -> None:
        """Restore another workspace's `record()`, even if it is older or empty."""
        if record or self._journal.current_path():
            self._journal.update(lambda _: record)
            self._folder.put_text(STATUS_FILE, serialize_public_status(record))

    def read(self) -> DataFrame:
        """Return the record as a one-row DataFrame, empty until the first partition is written."""
        if not self.record():
            return local_frame(self._spark, [], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).json(self._journal.current_path())
