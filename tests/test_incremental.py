"""Check that incremental updates match a full rebuild and are idempotent."""

import pytest
from pyspark.sql import functions as F

from tests.support.builders import day, lake, trade
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tradetrail.operators import marts, sql
from tradetrail.operators.staging import clean_transactions
from tradetrail.plans import incremental
from tradetrail.plans.catch_up import sync_marts
from tradetrail.sources.tables import read_lake

REFRESHES = {
    "insider_flows": (incremental.refresh_flows, sql.INSIDER_FLOWS),
    "owner_transactions": (incremental.refresh_owner_mart, sql.OWNER_TRANSACTIONS),
}


@pytest.mark.parametrize("name", REFRESHES)
def test_incremental_refresh_matches_full_rebuild(spark, workspace, tangled_dir, name):
    (refresh, statement), mart = REFRESHES[name], getattr(workspace, name)
    lake_df = read_lake(spark, tangled_dir)
    is_new = F.dayofmonth("filed_date") > 20
    mart.replace(getattr(marts, name)(clean_transactions(lake_df.filter(~is_new))))
    assert not refresh(mart, lake_df, lake_df.filter(is_new)).isEmpty()
    assert_matches_sql(mart.read(), tangled_dir, statement)
    assert refresh(mart, lake_df, lake_df.filter(is_new)).isEmpty()
    assert mart.last_changes().isEmpty()


def test_late_amendment_deletes_daily_flow_and_reassigns_first_buy_flag(
    spark, workspace
):
    existing = [
        trade("first", "2024-08-01"),
        trade("second", "2025-02-03"),
        trade(issuer_cik=2),
    ]
    amendment = trade(
        "fix", "2024-08-01", filed="2026-05-04", is_amendment=True, price_per_share=9e6
    )
    initial_df = clean_transactions(lake(spark, *existing))
    workspace.insider_flows.replace(marts.insider_flows(initial_df))
    workspace.owner_transactions.replace(marts.owner_transactions(initial_df))
    input_dfs = lake(spark, *existing, amendment), lake(spark, amendment)

    assert collect_sorted_tuples(
        incremental.refresh_flows(workspace.insider_flows, *input_dfs)
    ) == [(1, day("2024-08-01"), "delete", 1000.0, None)]
    assert collect_sorted_tuples(
        incremental.refresh_owner_mart(workspace.owner_transactions, *input_dfs)
    ) == [(100, 1, "later", day("2024-08-01"), day("2025-02-03"), 1)]
    changes_df = workspace.owner_transactions.last_changes()
    assert collect_sorted_tuples(changes_df, "accession_number", "is_withdrawn") == [
        ("first", True),
        ("second", False),
    ]


def test_merge_precedence_ignores_arrival_order(spark, workspace):
    staged_table = workspace.staged_transactions
    amendment = trade("fix", is_amendment=True)
    incoming_rows = [trade(), amendment, trade("again", filed="2026-09-01"), amendment]
    for batch_id, row in enumerate(incoming_rows):
        incremental.merge_staged(staged_table, lake(spark, row, row), batch_id)
    assert collect_sorted_tuples(
        staged_table.read(), "accession_number", "merged_in"
    ) == [("fix", 1)]


def test_sync_marts_handles_replaced_and_emptied_partitions(spark, workspace):
    existing = [
        trade("stale"),
        trade("second", "2026-03-03"),
        trade("third", "2026-03-04"),
    ]
    workspace.lake.replace_days(lake(spark, *existing))
    sync_marts(workspace)
    workspace.lake.replace_days(
        lake(spark, trade("new", "2026-03-05")), [day("2026-03-02")]
    )
    sync_marts(workspace)

    clean_df = clean_transactions(workspace.lake.read())
    assert collect_sorted_tuples(
        workspace.insider_flows.read()
    ) == collect_sorted_tuples(marts.insider_flows(clean_df))
    assert collect_sorted_tuples(
        workspace.owner_transactions.read()
    ) == collect_sorted_tuples(marts.owner_transactions(clean_df))
    changes_df = workspace.owner_transactions.last_changes()
    assert collect_sorted_tuples(changes_df, "accession_number") == [
        ("new",),
        ("second",),
        ("stale",),
    ]


def test_sync_marts_fully_rebuilds_externally_modified_mart(spark, workspace):
    workspace.lake.replace_days(lake(spark, trade()))
    sync_marts(workspace)
    workspace.insider_flows.replace(
        marts.insider_flows(lake(spark, trade(issuer_cik=9)))
    )
    sync_marts(workspace)
    assert collect_sorted_tuples(workspace.insider_flows.read(), "issuer_cik") == [(1,)]
