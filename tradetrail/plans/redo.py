"""Recover filings skipped because of date format drift by reprocessing only the affected days."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.plans.ingest import compute_day_outcomes, write_days
from tradetrail.sources import ownership
from tradetrail.sources.intake import IngestBatch, fetched_with
from tradetrail.sources.landing import Landing
from tradetrail.storage.folders import VersionedRecord
from tradetrail.storage.scratch import ScratchSpace, materialize
from tradetrail.storage.workspace import Workspace


def reprocess_drifted_days(workspace: Workspace, landing: Landing) -> DataFrame:
    """Re-ingest each day with a skipped filing that is valid under `landing.date_format`.

    Returns every previously skipped filing with its outcome and its day's status. Pending days are
    checkpointed first, as an interrupted run may already have cleared them from `skipped_filings`.
    """
    skipped = workspace.skipped_filings.read()
    checkpoint = VersionedRecord(workspace.folder / "redo")
    with ScratchSpace(workspace.spark) as scratch:
        recoverable = dict.fromkeys(
            map(str, _find_recoverable_days(skipped, landing, scratch)), True
        )
        days = sorted(
            map(
                dt.date.fromisoformat,
                checkpoint.update(lambda pending: pending | recoverable),
            )
        )
        batch = IngestBatch.of_days(landing, scratch, days)
        resolved = scratch.save(batch.resolve(batch.current_entries()))
        written = (
            compute_day_outcomes(batch.judged, resolved)
            .filter("outcome = 'written'")
            .collect()
        )
        if written:
            write_days(workspace, batch.judged, resolved, written)
        completed_days = [row.filed_date for row in written]
        checkpoint.update(
            lambda _: {str(day): True for day in days if day not in completed_days}
        )
        reprocessed = resolved.filter(F.col("index_date").isin(completed_days))
        return materialize(
            _build_recovery_report(
                skipped, reprocessed, workspace.lake.read(), completed_days
            )
        )


def _find_recoverable_days(
    skipped: DataFrame, landing: Landing, scratch: ScratchSpace
) -> list[dt.date]:
    invalid_filings = skipped.filter(F.col("reason") == "invalid_field")
    candidates = scratch.save(
        invalid_filings.select("document_id", "index_date").distinct()
    )
    documents = fetched_with(landing.documents, candidates.select("document_id"))
    valid_documents = ownership.validate_documents(
        documents, landing.date_format
    ).filter("verdict = 'valid'")
    days = (
        candidates.join(valid_documents, "document_id", "left_semi")
        .select("index_date")
        .distinct()
    )
    return [day for (day,) in days.collect()]


def _build_recovery_report(
    skipped: DataFrame,
    reprocessed: DataFrame,
    lake: DataFrame,
    completed_days: list[dt.date],
) -> DataFrame:
    recovered = (
        ownership.flatten(reprocessed, "line_id")
        .groupBy("line_id")
        .agg(
            F.count("*").alias("rows_recovered"),
            F.min("transaction_date").alias("first_transaction_date"),
        )
    )
    return (
        skipped.withColumnRenamed("index_date", "filed_date")
        .join(reprocessed.select("line_id", "outcome"), "line_id", "left")
        .join(recovered, "line_id", "left")
        .join(materialize(lake.groupBy("filed_date").count()), "filed_date", "left")
        .select(
            "line_id",
            "filed_date",
            "accession_number",
            F.col("reason").alias("old_outcome"),
            F.coalesce("outcome", "reason").alias("new_outcome"),
            F.zeroifnull("rows_recovered").alias("rows_recovered"),
            "first_transaction_date",
            F.col("filed_date").isin(completed_days).alias("day_redone"),
            F.zeroifnull("count").alias("day_rows"),
        )
    )
