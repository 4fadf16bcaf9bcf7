"""Tests that incremental updates read only affected data and that a build scans the lake once."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_dataframe, lake, trade
from tradetrail.operators import marts
from tradetrail.operators.staging import clean_transactions
from tradetrail.plans import dashboard, incremental
from tradetrail.plans.catch_up import sync_marts
from tradetrail.schemas import ISSUER_DAY_KEY, OWNER_ISSUER_KEY
from tradetrail.storage.keyed import PAGE_ROWS
from tradetrail.storage.scope import KeyScope
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.streaming.live_views import VIEWS

HISTORY = [
    trade(on=f"2025-0{month}-03", issuer_cik=2, shares=9e3) for month in range(1, 5)
]
HISTORY += [row | {"accession_number": "A-2", "owner_cik": 7} for row in HISTORY]


def _corrupt_stored_files(workspace):
    """Corrupt every Parquet file in the workspace so that reading any of them fails."""
    files = list(Path(workspace.folder.path).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def _rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("name", VIEWS)
def test_view_update_reads_only_affected_partitions(spark, workspace, name):
    VIEWS[name].apply(workspace, lake(spark, *HISTORY))
    _corrupt_stored_files(workspace)
    VIEWS[name].apply(workspace, lake(spark, trade()))


def test_merge_and_refresh_read_only_affected_months(spark, workspace):
    incremental.merge_staged(workspace.staged_transactions, lake(spark, *HISTORY), 0)
    workspace.insider_flows.replace(
        marts.insider_flows(clean_transactions(lake(spark, *HISTORY)))
    )
    _corrupt_stored_files(workspace)
    batch_df = lake(spark, trade(issuer_cik=2))
    incremental.merge_staged(workspace.staged_transactions, batch_df, 1)
    lake_df = lake(spark, *HISTORY).union(batch_df)
    changes_df = incremental.refresh_flows(workspace.insider_flows, lake_df, batch_df)
    assert (
        changes_df.count() == workspace.staged_transactions.last_changes().count() == 1
    )


@pytest.mark.parametrize(
    "columns", [ISSUER_DAY_KEY, OWNER_ISSUER_KEY], ids=["issuer days", "pairs"]
)
def test_refresh_scans_only_affected_lake_rows(spark, workspace, set_conf, columns):
    set_conf("spark.sql.adaptive.enabled", "false")
    changed_rows = [trade(), trade(on="2024-01-02", issuer_cik=3)]
    workspace.lake.replace_days(lake(spark, *HISTORY, *changed_rows))
    scope = KeyScope.touched_by(
        lake(spark, *changed_rows), columns, ScratchSpace(spark)
    )
    pruned_df = scope.near(workspace.lake.read())
    assert _rows_scanned(pruned_df) == len(changed_rows)


def test_single_issuer_scan_skips_other_issuers(spark, workspace, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    other_trades = [
        trade(f"A-{n}", "2026-03-03", owner_cik=n, issuer_cik=n % 2 * 8)
        for n in range(5000)
    ]
    workspace.lake.replace_days(lake(spark, trade(), *other_trades))
    sync_marts(workspace)
    scope = KeyScope.touched_by(
        lake(spark, trade()), OWNER_ISSUER_KEY, ScratchSpace(spark)
    )
    assert _rows_scanned(scope.near(workspace.lake.read())) == 1
    assert _rows_scanned(scope.near(workspace.owner_transactions.read())) <= PAGE_ROWS


def test_release_scans_lake_once_and_prunes_partitions_for_trailing_reports(
    spark, workspace, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    partitions_read = set()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def record_input_partitions(transactions_df, _):
        partitions_read.update(
            Path(file).parent.name for file in transactions_df.inputFiles()
        )
        return transactions_df.select(F.lit(1).alias("one"))

    monkeypatch.setattr(dashboard.front_page, "notable_trades", record_input_partitions)
    lake_df = lake(spark, *HISTORY)
    closes_df = make_dataframe(spark, "market_closes", [])
    dashboard.rebuild_dashboard(
        workspace, lake_df.mapInArrow(count_rows, lake_df.schema), closes_df
    )
    assert (rows_read.value, partitions_read) == (
        len(HISTORY),
        {"part=202503", "part=202504"},
    )
