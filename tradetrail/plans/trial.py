"""Trial run: ingest the first few filings of one day as an end-to-end smoke test."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.trades import gross_value
from tradetrail.plans.ingest import compute_day_outcomes
from tradetrail.sources.filings import to_lake_rows
from tradetrail.sources.intake import IngestBatch
from tradetrail.sources.landing import Landing
from tradetrail.storage.daily import DailyPartitionedTable
from tradetrail.storage.scratch import ScratchSpace

log = logging.getLogger(__name__)

TRIAL_ENTRIES = 25


def summarise_by_code(lake: DataFrame) -> DataFrame:
    """Return raw row counts and whole-dollar totals per transaction code, most frequent first."""
    return (
        lake.groupBy("transaction_code")
        .agg(
            F.count("*").alias("row_count"),
            F.round(F.sum(gross_value())).alias("gross_value"),
        )
        .orderBy(F.desc("row_count"), "transaction_code")
    )


def trial_run(
    working_lake: DailyPartitionedTable,
    landing: Landing,
    day: dt.date | None = None,
    limit: int = TRIAL_ENTRIES,
) -> DataFrame:
    """Overwrite a day with its first `limit` index entries and summarise the lake by code.

    `day` defaults to the latest day with entries. Its partition is left incomplete, so pass a
    working copy of the lake. If the day has no entries or fails to ingest, the copy is unchanged.
    """
    with ScratchSpace(working_lake.spark) as scratch:
        batch = IngestBatch.of_days(landing, scratch, None if day is None else [day])
        entries = batch.current_entries()
        day = entries.agg(F.max("index_date")).first()[0]
        if day is None:
            log.warning("the trial run found no entries")
        else:
            _ingest_sample(working_lake, batch, day, limit)
    return summarise_by_code(working_lake.read())


def _ingest_sample(
    lake: DailyPartitionedTable, batch: IngestBatch, day: dt.date, limit: int
) -> None:
    is_target_day = F.col("index_date") == day
    sample = (
        batch.current_entries().filter(is_target_day).orderBy("line_id").limit(limit)
    )
    resolved = batch.scratch.save(batch.resolve(sample, is_sample=True))
    status = compute_day_outcomes(batch.judged.filter(is_target_day), resolved).first()
    if status.outcome != "written":
        log.warning("the trial run of %s wrote nothing: %s", day, status.outcome)
        return
    lake.replace_days(to_lake_rows(resolved), [day])
    log.info(
        "%s: %d transactions written, %d filings skipped",
        day,
        status.row_count,
        status.unparseable_filings,
    )
