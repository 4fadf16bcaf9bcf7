"""Ingest landed indexes, listings and documents into the lake, partitioned by filed date.

All requested days are processed in a single Spark plan. Each day is written atomically, and a
failed day leaves its existing partition unchanged.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tradetrail.frames import run_concurrently, create_dates_df, local_frame
from tradetrail.operators.groups import latest_per_group
from tradetrail.sources import filings, form_index
from tradetrail.sources.intake import IngestBatch
from tradetrail.sources.landing import Landing
from tradetrail.storage.freshness import COUNTERS
from tradetrail.storage.scope import KeyScope
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.storage.workspace import Workspace

log = logging.getLogger(__name__)

STATUS_COLUMNS = ["filed_date", "outcome", *COUNTERS]
_STATUS_SCHEMA = (
    "filed_date date, outcome string, row_count bigint, filings_attempted bigint,"
    " unparseable_filings bigint, skip_rate double"
)


def compute_fetch_outcomes(
    validated_df: DataFrame, resolved_df: DataFrame
) -> DataFrame:
    """Return `STATUS_COLUMNS` and `recency` per fetch, independent of the day's other fetches."""
    outcome = (
        F.when(~form_index.is_usable(), "index_rejected")
        .when(F.col("fetch_errors") > 0, "fetch_failed")
        .otherwise("written")
    )
    # Use decimal division so that floating-point error doesn't affect how exact ties are rounded.
    ratio = F.try_divide(
        F.col("unparseable_filings").cast("decimal(20)"), "filings_attempted"
    )
    skip_rate = F.coalesce(F.bround(ratio, 4).cast("double"), F.lit(0.0))
    return (
        validated_df.join(
            filings.compute_fetch_counters(resolved_df), "fetch_id", "left"
        )
        .fillna(0)
        .withColumns({"outcome": outcome, "skip_rate": skip_rate})
        .select(
            F.col("index_date").alias("filed_date"),
            "outcome",
            *(
                F.when(F.col("outcome") == "written", F.col(name)).alias(name)
                for name in COUNTERS
            ),
            "fetch_id",
            F.array(F.unix_micros("fetched_at"), "fetch_id").alias("recency"),
        )
    )


def compute_day_outcomes(validated_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Return each day's outcome, given the resolved entries of the current fetches."""
    fetch_outcomes_df = compute_fetch_outcomes(validated_df, resolved_df)
    flagged_df = fetch_outcomes_df.withColumn(
        "is_usable", F.col("outcome") != "index_rejected"
    )
    return latest_per_group(flagged_df, ["filed_date"], ["is_usable", "recency"]).drop(
        "is_usable"
    )


def write_days(
    workspace: Workspace,
    validated_df: DataFrame,
    resolved_df: DataFrame,
    outcomes: Sequence[Row],
) -> DataFrame:
    """Write partitions and audit records for `outcomes` (one per day) and return the status rows.

    The lake is committed after the audit tables, so every day in the lake has its audit records
    even if the job is interrupted.
    """
    spark = workspace.spark
    written = {row.filed_date: row for row in outcomes if row.outcome == "written"}
    accepted_df = resolved_df.filter(
        F.col("fetch_id").isin([row.fetch_id for row in written.values()])
    )
    status_df = local_frame(
        spark,
        [[row[name] for name in STATUS_COLUMNS] for row in outcomes],
        _STATUS_SCHEMA,
    )
    staged, _, _ = run_concurrently(
        spark,
        partial(workspace.lake.stage, filings.to_lake_rows(accepted_df), written),
        partial(
            workspace.rejected_indexes.upsert,
            form_index.get_rejected_files(validated_df),
        ),
        partial(
            workspace.skipped_filings.sync,
            filings.skipped_filings(accepted_df),
            KeyScope(
                create_dates_df(spark, written, "index_date"),
                {"index_date": list(written)},
            ),
        ),
    )
    workspace.ingest_status.upsert(status_df)
    workspace.lake.commit(
        {
            day: metadata
            | {"fetch_id": written[day].fetch_id, "recency": written[day].recency}
            for day, metadata in staged.items()
        }
    )
    workspace.freshness.offer(*written.values())
    for row in outcomes:
        if row.outcome != "written":
            log.warning("%s was not written: %s", row.filed_date, row.outcome)
    return status_df


def ingest(
    workspace: Workspace, landing: Landing, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Ingest `days` (default: all landed days) and return one status row per landed day."""
    with ScratchSpace(workspace.spark) as scratch:
        batch = IngestBatch.of_days(landing, scratch, days)
        resolved_df = scratch.save(batch.resolve(batch.current_entries()))
        outcomes = compute_day_outcomes(batch.judged, resolved_df).collect()
        return write_days(workspace, batch.judged, resolved_df, outcomes)
