"""Nightly pipeline: ingest and refresh market data, then build marts, run tests and publish."""

import datetime as dt
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tradetrail.frames import run_concurrently, local_frame
from tradetrail.plans.dashboard import RebuildResult, rebuild_dashboard
from tradetrail.plans.ingest import ingest
from tradetrail.plans.market_refresh import refresh_market
from tradetrail.schemas import TABLE_SCHEMAS
from tradetrail.sources.landing import Landing
from tradetrail.storage.workspace import Workspace


class NightlyResult(NamedTuple):
    ingest_status: DataFrame
    rebuild: RebuildResult


def read_stored_closes(workspace: Workspace) -> DataFrame:
    """Return the market snapshot, or an empty DataFrame if there is no valid download yet."""
    if workspace.market_closes.exists():
        return workspace.market_closes.read()
    return local_frame(workspace.spark, [], TABLE_SCHEMAS["market_closes"])


def run_nightly(
    workspace: Workspace,
    landing: Landing,
    downloads_df: DataFrame,
    days: Sequence[dt.date] | None = None,
) -> NightlyResult:
    """Update the lake and the market snapshot, then rebuild the dashboard from the stored data.

    Failed days and rejected downloads leave existing data in place and don't block the rebuild.
    Each stage is atomic and idempotent, so an interrupted run is safe to retry.
    """
    status_df, _ = run_concurrently(
        workspace.spark,
        partial(ingest, workspace, landing, days),
        partial(refresh_market, workspace, downloads_df),
    )
    lake = workspace.lake.snapshot()
    closes_df = read_stored_closes(workspace)
    return NightlyResult(
        status_df, rebuild_dashboard(workspace, lake.rows, closes_df, lake.state())
    )
