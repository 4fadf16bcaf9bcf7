"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from tests.support.builders import LandingZoneBuilder, day, trade
from tests.support.compare import get_executed_plan, collect_sorted_tuples
from tradetrail import views
from tradetrail.analytics import queries as analytics
from tradetrail.operators.groups import salted_join, with_rank
from tradetrail.reports import queries as reports
from tradetrail.sources import queries as sources
from tradetrail.sources.filings import resolve_entries
from tradetrail.sources.intake import IngestBatch, fetched_with
from tradetrail.sources.landing import Landing
from tradetrail.storage.scope import KeyScope
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.streaming.live_views import VIEWS


@pytest.fixture(autouse=True)
def nothing_is_small(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "2000")


@pytest.fixture
def splits_early(set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")


def _shuffled_columns(df):
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
    assert exchange_inputs
    return set(re.findall(r"(\w+)#", "".join(exchange_inputs)))


def _count_shuffles(plan):
    return len(re.findall(r"[-:] Exchange ", plan))


def test_staging_partially_deduplicates_before_single_shuffle(spark, small_dir):
    after_shuffle, before_shuffle = get_executed_plan(
        views.staged(spark, small_dir)
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)
    assert re.search(r"WindowGroupLimit .* 1, Final", after_shuffle)


def test_trailing_report_pushes_down_filters_and_prunes_columns(spark, small_dir):
    (scan,) = re.findall(
        "FileScan.*", get_executed_plan(reports.net_flow_kpis(spark, small_dir))
    )
    assert "In(transaction_code, [P,S])" in scan
    assert "GreaterThan(transaction_date," in scan
    assert "name" not in scan.partition("ReadSchema")[2]


def test_first_buy_flag_does_not_reshuffle_wide_rows(spark, small_dir):
    plan = get_executed_plan(views.transactions(spark, small_dir))
    wide_side = "\n".join(
        line for line in plan.splitlines() if line.lstrip().startswith(":")
    )
    assert "security_title" in wide_side
    assert _count_shuffles(wide_side) == 1


def test_first_buy_join_is_eliminated_when_flag_is_unused(spark, small_dir):
    assert "Join" not in get_executed_plan(
        reports.issuer_running_flow(spark, small_dir)
    )


def test_with_rank_computes_row_counts_once(spark, small_dir):
    ranked_df = with_rank(
        views.closes(spark, small_dir), "place", [], F.lit(0), F.col("close_level")
    )
    assert get_executed_plan(ranked_df).count("FileScan") == 2


def test_holdings_breaks_scans_lake_once(spark, small_dir):
    assert (
        get_executed_plan(analytics.holdings_breaks(spark, small_dir)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("operation", ["rank", "salted_join"])
def test_skewed_key_is_split_across_tasks(spark, splits_early, operation):
    key = F.when(F.col("id") % 100 > 0, -1).otherwise(F.col("id"))
    df = spark.range(0, 40_000, 1, 16).withColumn("key", key)
    if operation == "rank":
        joined_df = with_rank(df, "place", ["key"], F.col("key") % 3)
    else:
        joined_df = salted_join(df, df.groupBy("key").count(), ["key"], ["id"], salts=2)
    assert "skew=true" in get_executed_plan(joined_df)


def test_single_day_ingest_pushes_filters_down_to_scan(spark, sample_dir):
    with ScratchSpace(spark) as scratch:
        batch = IngestBatch.of_days(
            Landing.read(spark, sample_dir), scratch, [day("2026-06-02")]
        )
        entries_df = batch.current_entries()
        assert "GreaterThanOrEqual(fetch_id," in get_executed_plan(entries_df)
        resolved_df = batch.resolve(entries_df)
        scans = re.findall("FileScan.*body#.*", get_executed_plan(resolved_df))
        assert ["GreaterThanOrEqual(fetched_at," in scan for scan in scans] == [
            True,
            True,
        ]
        assert "body" not in _shuffled_columns(resolved_df)


def test_late_refetch_excludes_documents_fetched_in_between(spark):
    builder = (
        LandingZoneBuilder().document("a", "first", at=1).document("a", "last", at=9)
    )
    builder.document("b", "other", at=5)
    documents_df = builder.landing(spark).documents
    filing_dirs_df = documents_df.filter("body = 'first'").select("filing_dir")
    assert collect_sorted_tuples(
        fetched_with(documents_df, filing_dirs_df), "body"
    ) == [("first",), ("last",)]


def test_full_read_does_not_shuffle_body_column(spark, small_dir):
    assert "body" not in _shuffled_columns(sources.skipped_filings(spark, small_dir))


@pytest.mark.parametrize("name", ["cluster_alerts", "filing_volume"])
def test_facts_for_skewed_scope_key_are_split_across_tasks(
    spark, workspace, splits_early, name
):
    view = VIEWS[name]
    row_id = F.col("id").cast("int")
    skewed_key = F.when(row_id % 100 == 0, row_id).otherwise(0)
    df = spark.range(0, 40_000, 1, 16).withColumns(
        {col_name: F.lit(value) for col_name, value in trade(officer_title="").items()}
        | {"transaction_seq": row_id, "owner_cik": F.xxhash64(row_id)}
        | {
            "issuer_cik": skewed_key.cast("long"),
            "filed_date": F.date_from_unix_date(skewed_key % 29),
        }
    )
    view.apply(workspace, df)
    fact_table = workspace.table(f"live/{name}/facts", view.fact_key, view.split_by)
    scope = KeyScope.touched_by(df, view.scope, ScratchSpace(spark))
    rows_per_task = Counter(
        fact_table.matching(scope).select(F.spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 40_000 and max(rows_per_task.values()) < 15_000


def test_filing_with_many_index_entries_is_split_across_tasks(spark, splits_early):
    landing = LandingZoneBuilder().good_day("2026-06-01", "a").landing(spark)
    unique_dir = F.when(F.col("id") % 100 == 0, F.col("id").cast("string"))
    filing_dir = unique_dir.otherwise("/archive/data/1/a")
    entries_df = spark.range(0, 40_000, 1, 16).withColumns(
        dict.fromkeys(
            ["line_id", "fetch_id", "index_date", "accession_number"], F.col("id")
        )
        | {"filing_dir": filing_dir}
    )
    assert "skew=true" in get_executed_plan(
        resolve_entries(entries_df, landing.listings, landing.documents)
    )
