"""Build versioned releases of the dashboard datasets and publish those that pass the data tests."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import run_concurrently, local_frame
from tradetrail.plans.warehouse import BuildResult, build_warehouse
from tradetrail.reports import clusters, filer_pages, front_page
from tradetrail.storage.folders import (
    PARQUET_OPTIONS,
    Folder,
    VersionedRecord,
    Record,
    generate_unique_name,
)
from tradetrail.storage.keyed import TableVersion
from tradetrail.storage.scratch import materialize
from tradetrail.storage.workspace import Workspace

log = logging.getLogger(__name__)

EXTRACTS = ("insider_flows", "owner_transactions", "market_returns")

# Sort keys for the issuer and owner page datasets: CIK, then display order. This lets a page read
# skip other filers using Parquet statistics. The last shuffle already partitions rows by CIK,
# except for very large filers, which are spread across many files.
FILER_PAGES = {
    "issuer_info": ["issuer_cik"],
    "issuer_running_flow": ["issuer_cik", "transaction_date"],
    "issuer_owners": ["issuer_cik", "sort_rank", "owner_cik"],
    "issuer_history": ["issuer_cik", "sort_rank", "accession_number"],
    "owner_info": ["owner_cik"],
    "owner_by_issuer": ["owner_cik", "sort_rank", "issuer_cik"],
    "owner_history": ["owner_cik", "sort_rank", "accession_number"],
}


@dataclass(frozen=True)
class Release:
    """A complete, immutable set of datasets. Its readers are unaffected by later releases."""

    folder: Folder

    def dataset(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)

    def page(self, name: str, cik: int) -> DataFrame:
        """Return a dataset's rows for one issuer or owner, in display order."""
        sort_cols = FILER_PAGES[name]
        return self.dataset(name).filter(F.col(sort_cols[0]) == cik).orderBy(*sort_cols)


class RebuildResult(NamedTuple):
    build: BuildResult
    release: Release
    manifest: DataFrame


def _published(workspace: Workspace) -> VersionedRecord:
    return VersionedRecord(workspace.folder / "releases" / "current")


def get_current_release(workspace: Workspace) -> Release | None:
    """Return the latest release that passed its tests, if any."""
    name = _published(workspace).current().get("release")
    return Release(workspace.folder / "releases" / name) if name else None


def list_unused_releases(workspace: Workspace) -> list[str]:
    """List the folders of superseded and unpublished releases."""
    current = _published(workspace).current().get("release", "")
    return (workspace.folder / "releases").paths_other_than(["current", current])


def _read_trailing_window(
    mart: TableVersion, end_date: dt.date | None, days: int
) -> DataFrame:
    """Read the mart rows needed for a trailing window, pruning earlier monthly partitions."""
    return mart.since(
        dt.date.fromordinal(max((end_date or dt.date.max).toordinal() - days, 1))
    )


def _get_dataset_builders(build: BuildResult) -> dict[str, Callable[[], DataFrame]]:
    """Map each dataset name to a function that builds it from the models, slowest first."""
    flows_mart, owner_mart = (build.marts[name] for name in EXTRACTS[:2])
    _, transactions_df, returns_df = (build.models[name] for name in EXTRACTS)
    spark = transactions_df.sparkSession
    status_df = front_page.lake_status(transactions_df)
    materialize_roles = partial(
        materialize, filer_pages.aggregate_by_role(transactions_df)
    )
    status_row, roles_df = run_concurrently(spark, status_df.first, materialize_roles)
    owner_issuer_df = filer_pages.roll_up_roles(roles_df)
    end_date = status_row.flows_through_date
    latest_purchase_date = status_row.buys_through_date

    flows_df = _read_trailing_window(
        flows_mart, end_date, max(front_page.KPI_DAYS, *front_page.LEADER_WINDOWS)
    )
    trades_df = _read_trailing_window(owner_mart, end_date, front_page.NOTABLE_DAYS)
    buys_df = _read_trailing_window(
        owner_mart, latest_purchase_date, max(clusters.SCREEN_WINDOWS)
    )
    leaders_df = materialize(front_page.flow_leaders(flows_df, end_date))
    return {
        "cluster_buys": partial(clusters.cluster_buys, buys_df, latest_purchase_date),
        "issuer_history": partial(filer_pages.issuer_history, transactions_df),
        "owner_history": partial(filer_pages.owner_history, transactions_df),
        "issuer_owners": partial(filer_pages.issuer_owners, owner_issuer_df),
        "owner_by_issuer": partial(filer_pages.owner_by_issuer, owner_issuer_df),
        "issuer_running_flow": partial(
            filer_pages.issuer_running_flow, transactions_df
        ),
        "owner_info": partial(filer_pages.owner_info, roles_df),
        "issuer_info": partial(filer_pages.issuer_info, owner_issuer_df),
        "lake_status": partial(local_frame, spark, [status_row], status_df.schema),
        "net_flow_kpis": partial(front_page.net_flow_kpis, flows_df, end_date),
        "daily_flows_vs_market": partial(
            front_page.daily_flows_vs_market, flows_df, returns_df, end_date
        ),
        "notable_trades": partial(front_page.notable_trades, trades_df, end_date),
        "flow_leaders": lambda: leaders_df,
        "top_net_flows": partial(front_page.top_net_flows, leaders_df),
        "filing_volume": partial(front_page.filing_volume, transactions_df),
        **{name: partial(build.models.get, name) for name in EXTRACTS},
    }


def _write_dataset(
    release: Release, name: str, compute: Callable[[], DataFrame]
) -> int:
    df, path = compute(), (release.folder / name).path
    if name in FILER_PAGES:
        df = df.sortWithinPartitions(*FILER_PAGES[name])
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def rebuild_dashboard(
    workspace: Workspace,
    lake_df: DataFrame,
    closes_df: DataFrame,
    lake_state: Record | None = None,
) -> RebuildResult:
    """Build and test the models, write a release from them, and publish it if all tests passed.

    Publishing is a single, final journal commit. Until then, readers see the previous release.
    """
    build = build_warehouse(workspace, lake_df, closes_df, lake_state)
    name = generate_unique_name()
    release = Release(workspace.folder / "releases" / name)
    builders = _get_dataset_builders(build)
    write_tasks = [
        partial(_write_dataset, release, *dataset) for dataset in builders.items()
    ]
    row_counts = dict(
        zip(builders, run_concurrently(workspace.spark, *write_tasks), strict=True)
    )

    if build.passed:
        _published(workspace).update(
            lambda _: {"release": name, "row_counts": row_counts}
        )
    else:
        log.error("release %s is not published, because data tests failed", name)
    manifest = [
        (dataset, "extract" if dataset in EXTRACTS else "page", row_count, build.passed)
        for dataset, row_count in row_counts.items()
    ]
    schema = "dataset_name string, dataset_kind string, row_count bigint, is_published boolean"
    return RebuildResult(build, release, local_frame(workspace.spark, manifest, schema))
