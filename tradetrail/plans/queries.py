"""End-to-end runs of each batch job on the input tables in `data_dir`.

Each run creates a fresh workspace, seeds it with the job's initial state, and returns the job's
output. Use the CLI to run the jobs against a persistent workspace.
"""

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail import views
from tradetrail.frames import local_frame, union_all
from tradetrail.operators import marts
from tradetrail.operators.series import with_close
from tradetrail.operators.staging import clean_transactions
from tradetrail.plans import backfill, catch_up, incremental, ingest, open_lake, redo
from tradetrail.plans.backup import Backups
from tradetrail.plans.dashboard import rebuild_dashboard
from tradetrail.plans.export import export_notable_trades
from tradetrail.plans.lake import register_view, inventory, load_history
from tradetrail.plans.market_refresh import refresh_market
from tradetrail.plans.nightly import run_nightly
from tradetrail.plans.rematerialize import rematerialize
from tradetrail.plans.trial import trial_run
from tradetrail.plans.warehouse import build_warehouse
from tradetrail.schemas import ISSUER_DAY_KEY, LAKE_SCHEMA
from tradetrail.sources.intake import IngestBatch
from tradetrail.sources.landing import Landing
from tradetrail.sources.tables import read_lake, read_table
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.storage.workspace import Workspace

# Default filing year for the initial load of the incremental jobs.
BASE_YEAR = 2025


def _create_workspace_with_lake(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.fresh(spark)
    partitions = read_table(spark, data_dir, "lake_partitions")
    load_history(workspace.lake, read_lake(spark, data_dir), partitions)
    return workspace


def _compute_day_outcomes(
    spark: SparkSession, data_dir: str, scratch: ScratchSpace
) -> DataFrame:
    batch = IngestBatch.of(Landing.read(spark, data_dir), scratch)
    return ingest.compute_day_outcomes(
        batch.judged, batch.resolve(batch.current_entries())
    )


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every day in the landing zone into an empty lake and return the lake's rows."""
    workspace = Workspace.fresh(spark)
    ingest.ingest(workspace, Landing.read(spark, data_dir))
    return workspace.lake.read()


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return each day's ingest outcome and counters, without writing to the lake."""
    status_table = Workspace.fresh(spark).ingest_status
    with ScratchSpace(spark) as scratch:
        status_table.upsert(
            _compute_day_outcomes(spark, data_dir, scratch).select(
                *ingest.STATUS_COLUMNS
            )
        )
    return status_table.read()


def freshness_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the freshness record from the successful days' counters and return it."""
    freshness = Workspace.fresh(spark).freshness
    with ScratchSpace(spark) as scratch:
        day_outcomes = _compute_day_outcomes(spark, data_dir, scratch)
        freshness.offer(*day_outcomes.filter(F.col("outcome") == "written").collect())
    return freshness.read().drop("written_at")


def missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekdays that have no lake partition, with the index path for each."""
    partitions = read_table(spark, data_dir, "lake_partitions")
    return backfill.find_missing_partitions(
        partitions, read_table(spark, data_dir, "index_fetches")
    )


def resumable_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing weekdays up to the latest fetched date and report on every weekday."""
    landing = Landing.read(spark, data_dir)
    start = backfill.DEFAULT_START_DATE
    end = landing.fetches.agg(F.max("index_date")).first()[0] or start - dt.timedelta(
        days=1
    )
    existing_dates = [
        row.filed_date
        for row in read_table(spark, data_dir, "lake_partitions").collect()
    ]
    return backfill.backfill(
        Workspace.fresh(spark), landing, start, end, held_elsewhere=existing_dates
    )


def rematerialize_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-ingest all days into the existing lake and report before/after counts per partition."""
    return rematerialize(
        _create_workspace_with_lake(spark, data_dir), Landing.read(spark, data_dir)
    )


def scan_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the lake by filed date, register it as a view, and return partition statistics."""
    lake = _create_workspace_with_lake(spark, data_dir).lake.snapshot()
    register_view(lake)
    return inventory(lake)


def trial_run_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest day's first entries, then summarise the lake by transaction code."""
    return trial_run(
        _create_workspace_with_lake(spark, data_dir).lake, Landing.read(spark, data_dir)
    )


def backup_and_verify_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the lake, restore it, and report whether each restored partition matches."""
    workspace = _create_workspace_with_lake(spark, data_dir)
    backups = Backups(workspace.folder / "backups")
    restore_target = Workspace.fresh(spark)
    return backups.take(workspace, rehearsal=restore_target).partitions(spark)


def restore_all_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all data before and after a nightly run, restore the later backup, then roll back."""
    workspace = _create_workspace_with_lake(spark, data_dir)
    today = dt.datetime.now(dt.UTC).date()
    backups = Backups(workspace.folder / "backups")
    backup_dates = {1: today - dt.timedelta(1), 2: today}
    workspace.market_closes.replace(views.closes(spark, data_dir))
    catch_up.sync_marts(workspace)
    backups.take(workspace, backup_dates[1]).raise_on_damage()

    ingest.ingest(workspace, Landing.read(spark, data_dir))
    refresh_market(workspace, read_table(spark, data_dir, "market_fetches"))
    catch_up.sync_marts(workspace)
    backups.take(workspace, backup_dates[2]).raise_on_damage()

    restore_target = Workspace.fresh(spark)
    return union_all(
        backups.restore(backup_dates[seq], restore_target).select(
            F.lit(seq).alias("backup_seq"), "*"
        )
        for seq in (2, 1)
    )


def publish_open_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake as plain Parquet before and after a rerun; audit it as an external reader."""
    workspace = _create_workspace_with_lake(spark, data_dir)
    publish_dir = workspace.folder / "open"
    open_lake.publish_lake(workspace, publish_dir)
    ingest.ingest(workspace, Landing.read(spark, data_dir))
    open_lake.publish_lake(workspace, publish_dir)
    return open_lake.audit_published_partitions(publish_dir)


def redo_drifted_days(
    spark: SparkSession, data_dir: str, date_format: str = "MM/dd/yyyy"
) -> DataFrame:
    """Ingest all days, reprocess with an additional date format, and return the recovery report."""
    workspace = Workspace.fresh(spark)
    landing = Landing.read(spark, data_dir)
    ingest.ingest(workspace, landing)
    return redo.reprocess_drifted_days(
        workspace, replace(landing, date_format=date_format)
    )


def market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored market snapshot from the downloads, and return it."""
    workspace = Workspace.fresh(spark)
    workspace.market_closes.replace(views.closes(spark, data_dir))
    refresh_market(workspace, read_table(spark, data_dir, "market_fetches"))
    return workspace.market_closes.read()


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four models and return their row counts and data test results."""
    lake = read_lake(spark, data_dir)
    return build_warehouse(
        Workspace.fresh(spark), lake, views.closes(spark, data_dir)
    ).report()


def dashboard_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a release of all dashboard datasets, and return its manifest."""
    lake = read_lake(spark, data_dir)
    return rebuild_dashboard(
        Workspace.fresh(spark), lake, views.closes(spark, data_dir)
    ).manifest


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline and return the updated flows mart joined to the index closes."""
    workspace = _create_workspace_with_lake(spark, data_dir)
    workspace.market_closes.replace(views.closes(spark, data_dir))
    downloads = read_table(spark, data_dir, "market_fetches")
    run_nightly(workspace, Landing.read(spark, data_dir), downloads)
    flows = workspace.insider_flows.read().select(*ISSUER_DAY_KEY, *marts.FLOW_MEASURES)
    return with_close(flows, workspace.market_closes.read())


def daily_notable_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each filing day's ten largest trades as CSV, and read the files back."""
    return export_notable_trades(
        Workspace.fresh(spark), views.load_clean_transactions(spark, data_dir)
    ).read()


def _filed_year_predicates(year: int) -> tuple[Column, Column, Column]:
    """Return pushdown-friendly predicates for rows filed before, during and after `year`."""
    filed_date = F.col("filed_date")
    start = dt.date(year, 1, 1)
    end = dt.date(year, 12, 31)
    return filed_date < start, filed_date.between(start, end), filed_date > end


def merge_staged_transactions(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Stage the base year, merge later filings, backfill earlier ones, then replay the base year."""
    lake, (before_base, in_base, after_base) = read_lake(
        spark, data_dir
    ), _filed_year_predicates(base_year)
    staged = Workspace.fresh(spark).staged_transactions
    for batch_id, batch_filter in enumerate(
        [in_base, after_base, before_base, in_base]
    ):
        incremental.merge_staged(staged, lake.filter(batch_filter), batch_id)
    return staged.read()


def refresh_insider_flows(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Refresh the flows mart from its state at the end of `base_year` and return changed days."""
    lake, (_, _, after_base) = read_lake(spark, data_dir), _filed_year_predicates(
        base_year
    )
    mart = Workspace.fresh(spark).insider_flows
    mart.replace(marts.insider_flows(clean_transactions(lake.filter(~after_base))))
    return incremental.refresh_flows(mart, lake, lake.filter(after_base))


def refresh_first_buys(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Extend the owner mart from `base_year` to the full lake and return the changed first buys."""
    lake, (_, in_base, _) = read_lake(spark, data_dir), _filed_year_predicates(
        base_year
    )
    mart = Workspace.fresh(spark).owner_transactions
    mart.replace(marts.owner_transactions(clean_transactions(lake.filter(in_base))))
    return incremental.refresh_owner_mart(mart, lake, lake.filter(~in_base))


def catch_up_marts(
    spark: SparkSession, data_dir: str, emptied_month: str = "2026-01"
) -> DataFrame:
    """Sync both marts after a re-ingest and again after truncating a month, then reconcile them."""
    workspace = _create_workspace_with_lake(spark, data_dir)
    catch_up.sync_marts(workspace)
    before = workspace.owner_transactions.read()

    ingest.ingest(workspace, Landing.read(spark, data_dir))
    catch_up.sync_marts(workspace)
    days_to_truncate = [
        day for day in workspace.lake.days() if str(day).startswith(emptied_month)
    ]
    workspace.lake.replace_days(local_frame(spark, [], LAKE_SCHEMA), days_to_truncate)
    catch_up.sync_marts(workspace)

    after = workspace.owner_transactions.read()
    flows = workspace.insider_flows.read()
    return catch_up.reconcile_issuer_days(before, after, flows)
