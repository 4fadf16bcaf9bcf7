"""Resumable backfill of the weekday partitions missing from the lake, oldest first."""

import datetime as dt
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import local_frame
from tradetrail.functions.dates import is_weekday
from tradetrail.functions.links import index_path
from tradetrail.plans.ingest import compute_day_outcomes, write_days
from tradetrail.sources.intake import IngestBatch
from tradetrail.sources.landing import Landing
from tradetrail.storage.folders import VersionedRecord
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.storage.workspace import Workspace

log = logging.getLogger(__name__)

# The earliest filed date covered by the lake.
DEFAULT_START_DATE = dt.date(2024, 7, 22)

# Number of days ingested per commit. An interruption loses at most one batch of work.
DAYS_PER_BATCH = 64


def _explode_weekdays(start: Column, end: Column) -> Column:
    """Generate one row per weekday from `start` to `end`, inclusive."""
    days = F.when(start <= end, F.sequence(start, end))
    return F.explode(F.filter(days, is_weekday)).alias("filed_date")


def find_missing_partitions(
    partitions_df: DataFrame, fetches_df: DataFrame, start: dt.date = DEFAULT_START_DATE
) -> DataFrame:
    """Return weekdays with no partition, up to the latest fetched date, with their fetch stats."""
    attempts_df = fetches_df.groupBy(F.col("index_date").alias("filed_date")).agg(
        F.count("*").alias("fetch_count"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias(
            "last_status"
        ),
    )
    return (
        fetches_df.agg(F.max("index_date").alias("end"))
        .select(_explode_weekdays(F.lit(start), F.col("end")))
        .join(partitions_df, "filed_date", "left_anti")
        .join(attempts_df, "filed_date", "left")
        .select(
            "filed_date",
            index_path(F.col("filed_date")).alias("index_path"),
            F.coalesce("fetch_count", F.lit(0)).alias("fetch_count"),
            "last_status",
        )
    )


def backfill(
    workspace: Workspace,
    landing: Landing,
    start: dt.date,
    end: dt.date,
    held_elsewhere: Collection[dt.date] = (),
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Write the missing weekdays from `start` through `end`, stopping at the first failure.

    Days already in the lake or in `held_elsewhere` are never overwritten. Each weekday is reported
    as `kept`, `written`, `not_landed`, `failed` or `pending`. The first attempt persists its
    planned dates, so the report of a resumed run covers all attempts.
    """
    spark = workspace.spark
    calendar_df = spark.range(1).select(_explode_weekdays(F.lit(start), F.lit(end)))
    landed_df = landing.fetches.groupBy(F.col("index_date").alias("filed_date")).count()
    fetch_counts = dict(calendar_df.join(landed_df, "filed_date", "left").collect())
    missing = sorted(
        fetch_counts.keys() - workspace.lake.days().keys() - set(held_elsewhere)
    )

    journal = VersionedRecord(workspace.folder / "backfills" / f"{start}_{end}")
    plan = journal.update(
        lambda existing: existing or {"missing": [str(day) for day in missing]}
    )
    planned = {dt.date.fromisoformat(day) for day in plan["missing"]}.union(missing)

    failed_day = _backfill_days(
        workspace, landing, [day for day in missing if fetch_counts[day]], days_per_step
    )
    if failed_day:
        log.warning("the backfill of %s to %s ended at %s", start, end, failed_day)
    written = {
        day: metadata
        for day, metadata in workspace.lake.days().items()
        if day in planned
    }
    _restore_freshness(workspace, written.keys() - missing)

    def get_outcome(day: dt.date) -> str:
        if day not in planned:
            return "kept"
        if day in written:
            return "written"
        if failed_day is None or day < failed_day:
            return "not_landed"
        return "failed" if day == failed_day else "pending"

    report_rows = [(day, get_outcome(day)) for day in sorted(fetch_counts)]
    row_counts_df = workspace.lake.read(written).groupBy("filed_date").count()
    row_count = F.when(F.col("outcome") == "written", F.coalesce("count", F.lit(0)))
    return (
        local_frame(spark, report_rows, "filed_date date, outcome string")
        .join(row_counts_df, "filed_date", "left")
        .select("filed_date", "outcome", row_count.alias("row_count"))
    )


def _backfill_days(
    workspace: Workspace, landing: Landing, days: Sequence[dt.date], days_per_step: int
) -> dt.date | None:
    """Ingest landed days in order, stopping at the first failure. Return the failed day, if any."""
    for offset in range(0, len(days), days_per_step):
        with ScratchSpace(workspace.spark) as scratch:
            batch = IngestBatch.of_days(
                landing, scratch, days[offset : offset + days_per_step]
            )
            resolved_df = scratch.save(batch.resolve(batch.current_entries()))
            outcomes = compute_day_outcomes(batch.judged, resolved_df).collect()
            failed_day = min(
                (row.filed_date for row in outcomes if row.outcome != "written"),
                default=None,
            )
            processed = [
                row
                for row in outcomes
                if failed_day is None or row.filed_date <= failed_day
            ]
            write_days(workspace, batch.judged, resolved_df, processed)
        if failed_day:
            return failed_day
    return None


def _restore_freshness(
    workspace: Workspace, previously_written: Collection[dt.date]
) -> None:
    """Retry the freshness update for a prior attempt's latest day, in case it was interrupted."""
    if previously_written and workspace.ingest_status.exists():
        latest_df = workspace.ingest_status.read().filter(
            F.col("filed_date") == max(previously_written)
        )
        workspace.freshness.offer(
            *latest_df.filter(F.col("outcome") == "written").collect()
        )
