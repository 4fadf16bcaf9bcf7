"""Incrementally sync the stored marts with the lake by recomputing the affected keys."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import run_concurrently
from tradetrail.operators import marts
from tradetrail.operators.staging import clean_transactions
from tradetrail.plans.incremental import refresh_flows, refresh_owner_mart
from tradetrail.schemas import ISSUER_DAY_KEY
from tradetrail.storage.daily import DailyPartitionedTable, TableSnapshot
from tradetrail.storage.folders import Record
from tradetrail.storage.workspace import Workspace


def _get_changed_rows(
    lake: DailyPartitionedTable, current: TableSnapshot, synced_state: Record
) -> DataFrame | None:
    """Return rows added or removed since `synced_state`, or None if that state is unavailable."""
    previous = {
        dt.date.fromisoformat(day): metadata for day, metadata in synced_state.items()
    }
    added = {
        day: metadata
        for day, metadata in current.days.items()
        if previous.get(day) != metadata
    }
    removed = {
        day: metadata
        for day, metadata in previous.items()
        if current.days.get(day) != metadata
    }
    if not previous or not all(
        lake.folder_of(*partition).exists() for partition in removed.items()
    ):
        return None
    return lake.read(added).union(lake.read(removed))


def sync_marts(workspace: Workspace) -> None:
    """Update both marts to match a full rebuild from the current lake.

    Each mart commits its rows together with the lake state they reflect, so an interruption loses
    no changes. Both the old and new rows of an overwritten partition count as changes. A mart with
    no recorded lake state is fully rebuilt. Flows are then built from the owner mart, which
    contains every clean row, so the lake is deduplicated only once.
    """
    snapshot = workspace.lake.snapshot()
    flows = workspace.insider_flows
    owners = workspace.owner_transactions
    lake_state = snapshot.state()

    def sync_owners() -> None:
        changed_df = _get_changed_rows(workspace.lake, snapshot, owners.note())
        if changed_df is None:
            owners.replace(
                marts.owner_transactions(clean_transactions(snapshot.rows)), lake_state
            )
        elif owners.note() != lake_state:
            refresh_owner_mart(owners, snapshot.rows, changed_df, lake_state)

    def try_sync_flows() -> bool:
        changed_df = _get_changed_rows(workspace.lake, snapshot, flows.note())
        if changed_df is not None and flows.note() != lake_state:
            refresh_flows(flows, snapshot.rows, changed_df, lake_state)
        return changed_df is not None

    _, flows_synced = run_concurrently(workspace.spark, sync_owners, try_sync_flows)
    if not flows_synced:
        flows.replace(marts.insider_flows(owners.read()), lake_state)


def reconcile_issuer_days(
    before_df: DataFrame, after_df: DataFrame, flows_df: DataFrame
) -> DataFrame:
    """Compare the previous and current owner marts per issuer day and join the current flows."""
    combined_df = before_df.withColumn("is_now", F.lit(False)).union(
        after_df.withColumn("is_now", F.lit(True))
    )
    is_current = F.col("is_now")
    issuer_days_df = combined_df.groupBy(*ISSUER_DAY_KEY).agg(
        F.count_if(~is_current).alias("rows_before"),
        F.count_if(is_current).alias("rows_after"),
        F.count_if(is_current & F.col("is_amendment")).alias("amendment_rows"),
        F.count_if(is_current & F.col("is_first_buy")).alias("first_buys"),
        F.sum(F.when(is_current, F.col("gross_value"))).alias("gross_value"),
    )
    return issuer_days_df.join(
        flows_df.select(*ISSUER_DAY_KEY, *marts.FLOW_MEASURES), ISSUER_DAY_KEY, "left"
    )
