"""Tests that jobs avoid shuffling or rewriting unchanged rows."""

import pytest
from pyspark.sql import functions as F

from tests.support.builders import day, make_dataframe, lake, trade
from tests.support.compare import collect_sorted_tuples
from tests.support.costs import measure_cost
from tradetrail.operators import groups, marts
from tradetrail.operators.staging import clean_transactions
from tradetrail.plans import dashboard
from tradetrail.plans.backup import Backups
from tradetrail.plans.catch_up import sync_marts
from tradetrail.plans.incremental import merge_staged
from tradetrail.reports import filer_pages
from tradetrail.storage import daily, keyed, scope, sieve
from tradetrail.storage.scratch import OPEN_FILES_SETTING
from tradetrail.storage.workspace import Workspace

ROWS = 1000
SALES = [trade(f"S-{n}", transaction_seq=n, transaction_code="S") for n in range(ROWS)]


@pytest.fixture(autouse=True)
def nothing_is_small(set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(keyed, "MIN_SIEVED_BYTES", 0)
    monkeypatch.setattr(scope, "MIN_SIEVED_KEYS", 0)


def test_backup_and_restore_avoid_full_table_shuffle(spark, workspace, tmp_path):
    workspace.lake.replace_days(lake(spark, *SALES))
    sync_marts(workspace)
    backups = Backups(workspace.folder / "backups")
    target = Workspace(spark, tmp_path / "other")
    today = day("2026-06-01")
    assert (
        measure_cost(spark, lambda: backups.take(workspace, today))["shuffled"]
        < ROWS / 10
    )
    assert (
        measure_cost(spark, lambda: backups.restore(today, target))["shuffled"]
        < ROWS / 10
    )
    assert collect_sorted_tuples(
        target.owner_transactions.read()
    ) == collect_sorted_tuples(workspace.owner_transactions.read())
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_read_shuffles_only_potentially_updated_rows(spark, workspace):
    table = workspace.staged_transactions
    table.replace(lake(spark, *SALES))
    for accession, count in (("second", 2), ("third", 1), ("nothing", 0)):
        table.upsert(
            lake(
                spark, *(row | {"accession_number": accession} for row in SALES[:count])
            )
        )
    assert measure_cost(spark, lambda: table.read().collect())["shuffled"] < ROWS / 10
    expected = [(0, "third"), (1, "second"), *((n, f"S-{n}") for n in range(2, ROWS))]
    assert (
        collect_sorted_tuples(table.read(), "transaction_seq", "accession_number")
        == expected
    )


@pytest.mark.parametrize("words", [1, 64, sieve.WORDS])
def test_bloom_filter_loses_no_rows_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(ROWS).select(F.nullif("id", F.lit(1)).alias("id"))
    bloom_filter = sieve.BloomFilter.of(
        spark.range(0, ROWS, 3).select(F.col("id").cast("int"))
    )
    candidates_df = bloom_filter.passing(df)
    excluded_df = bloom_filter.ruled_out(df)
    assert {row.id for row in candidates_df.collect()} >= set(range(0, ROWS, 3))
    assert collect_sorted_tuples(
        candidates_df.union(excluded_df)
    ) == collect_sorted_tuples(df)


def test_large_lake_write_shuffles_rows_in_batches(
    spark, workspace, monkeypatch, set_conf
):
    monkeypatch.setattr(daily, "ROWS_PER_SORT", 100)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    trades = [
        trade(f"A-{n // 6}", f"2026-03-0{3 - n % 3}", shares=None) for n in range(ROWS)
    ]
    lake_df = lake(spark, *trades, trade(owner_name="Zoë"))
    assert (
        measure_cost(spark, lambda: workspace.lake.replace_days(lake_df))["shuffled"]
        < ROWS / 2
    )
    assert collect_sorted_tuples(workspace.lake.read()) == collect_sorted_tuples(
        lake_df
    )
    assert len(workspace.lake.read().inputFiles()) == 3


def test_sync_marts_avoids_shuffling_full_owner_issuer_history(spark, workspace):
    workspace.lake.replace_days(lake(spark, *SALES, trade("buy", "2026-03-04")))
    sync_marts(workspace)
    late_trades = [trade("earlier", "2026-02-02", "2026-04-01")]
    late_trades.append(trade("sale", "2026-04-01", transaction_code="S"))
    for rows, first_buy in ((late_trades, "earlier"), ([], "buy")):
        workspace.lake.replace_days(lake(spark, *rows), [day("2026-04-01")])
        assert measure_cost(spark, lambda: sync_marts(workspace))["shuffled"] < ROWS / 2
        clean_df = clean_transactions(workspace.lake.read())
        mart_df = workspace.owner_transactions.read()
        assert collect_sorted_tuples(mart_df) == collect_sorted_tuples(
            marts.owner_transactions(clean_df)
        )
        assert collect_sorted_tuples(
            mart_df.filter("is_first_buy"), "accession_number"
        ) == [(first_buy,)]
        assert collect_sorted_tuples(
            workspace.insider_flows.read()
        ) == collect_sorted_tuples(marts.insider_flows(clean_df))


def test_owner_info_reuses_shared_mart_aggregation(spark, workspace, monkeypatch):
    owner_info = dashboard.filer_pages.owner_info
    input_counts = []

    def owner_info_spy(df):
        input_counts.append(df.count())
        return owner_info(df)

    monkeypatch.setattr(dashboard.filer_pages, "owner_info", owner_info_spy)
    lake_df = lake(spark, *SALES, trade(is_officer=True))
    closes_df = make_dataframe(spark, "market_closes", [])
    release = dashboard.rebuild_dashboard(workspace, lake_df, closes_df).release
    assert input_counts == [2]
    assert collect_sorted_tuples(release.dataset("owner_info"), "owner_roles") == [
        ("Director · Officer",)
    ]
    assert collect_sorted_tuples(
        release.dataset("issuer_owners"), "bought", "sold"
    ) == [(1e3, 1e3 * ROWS)]


def test_merge_writes_only_superseding_rows(spark, workspace):
    table = workspace.staged_transactions
    amendment = SALES[0] | {"is_amendment": True}
    merge_staged(table, lake(spark, *SALES), 0)
    merge_cost = measure_cost(
        spark, lambda: merge_staged(table, lake(spark, amendment), 1)
    )
    assert merge_cost["written"] == 1 and merge_cost["shuffled"] < ROWS / 10
    assert (
        measure_cost(spark, lambda: merge_staged(table, lake(spark, *SALES), 2))[
            "written"
        ]
        == 0
    )
    assert collect_sorted_tuples(table.read().groupBy("merged_in").count()) == [
        (0, ROWS - 1),
        (1, 1),
    ]


@pytest.mark.parametrize("name", ["issuer_history", "owner_history"])
def test_history_is_ranked_and_written_with_one_shuffle(spark, workspace, name):
    workspace.owner_transactions.replace(marts.owner_transactions(lake(spark, *SALES)))
    release = dashboard.Release(workspace.folder / "release")
    mart = workspace.owner_transactions

    def write_history():
        dashboard._write_dataset(
            release, name, lambda: getattr(filer_pages, name)(mart.read())
        )

    assert measure_cost(spark, write_history)["shuffled"] < 1.1 * ROWS
    assert collect_sorted_tuples(release.dataset(name), "sort_rank") == [(1,)] * ROWS


@pytest.mark.parametrize("limit", [0, 100, ROWS])
def test_colocated_rank_matches_standard_rank_for_any_group_size(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(groups, "WINDOW_ROWS", limit)
    id_col = F.col("id")
    key = F.when(id_col % 2 == 0, 0).when(id_col % 31 > 0, id_col % 31)
    df = spark.range(ROWS).withColumn("key", key)
    order_cols = [id_col % 5, F.nullifzero(id_col % 7)]
    ranked_df = groups.with_colocated_rank(df, "place", "key", *order_cols)
    expected_df = groups.with_rank(df, "place", ["key"], *order_cols)
    assert (ranked_df.dtypes, collect_sorted_tuples(ranked_df)) == (
        expected_df.dtypes,
        collect_sorted_tuples(expected_df),
    )
