"""Streaming ingestion: each index fetch is processed once, when its record lands.

A fetch record must land last, after its lines and the listings and documents they reference. It
is the fetch's completion marker, regardless of how many files its lines span.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradetrail.operators.groups import latest_per_group
from tradetrail.plans.ingest import compute_fetch_outcomes, write_days
from tradetrail.sources.form_index import extract_ownership_entries
from tradetrail.sources.intake import IngestBatch
from tradetrail.sources.landing import Landing
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.storage.workspace import Workspace
from tradetrail.streaming.arrivals import build_checkpointed_writer


def ingest_fetches(workspace: Workspace, landing: Landing, fetches: DataFrame) -> None:
    """Write each day's latest successful fetch, unless a newer one is already stored.

    Each partition records its source fetch, so stale fetches are ignored, replays are idempotent,
    and arrival order doesn't matter.
    """
    stored_days = workspace.lake.days()

    def should_write(fetch: Row) -> bool:
        if fetch.filed_date not in stored_days:
            return True
        is_same_or_newer = fetch.recency >= stored_days[fetch.filed_date].get(
            "recency", []
        )
        return is_same_or_newer and fetch.outcome == "written"

    with ScratchSpace(workspace.spark) as scratch:
        batch = IngestBatch.of(landing, scratch, scratch.save(fetches.distinct()))
        entries = extract_ownership_entries(batch.landing.lines, batch.judged)
        resolved = scratch.save(batch.resolve(entries))
        outcomes = compute_fetch_outcomes(batch.judged, resolved)
        flagged = outcomes.withColumn("succeeded", F.col("outcome") == "written")
        latest_fetches = latest_per_group(
            flagged, ["filed_date"], ["succeeded", "recency"]
        ).collect()
        write_days(
            workspace,
            batch.judged,
            resolved,
            [fetch for fetch in latest_fetches if should_write(fetch)],
        )


def start_ingest(
    workspace: Workspace,
    fetches: DataFrame,
    data_dir: str,
    interval: str | None = None,
    date_format: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of fetch records, reloading the landing zone in `data_dir` for each batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        landing = Landing.read(workspace.spark, data_dir)
        ingest_fetches(workspace, replace(landing, date_format=date_format), batch_df)

    return (
        build_checkpointed_writer(fetches, workspace, "ingest", interval)
        .foreachBatch(process_batch)
        .start()
    )
