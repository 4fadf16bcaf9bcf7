"""Check that each query with a SQL equivalent returns the same rows as its reference SQL."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.running import run_per_param_concurrently
from tradetrail.analytics import queries as analytics
from tradetrail.analytics import sql as analytics_sql
from tradetrail.operators import queries as operators
from tradetrail.operators import sql as operators_sql
from tradetrail.plans import queries as plans
from tradetrail.plans import sql as plans_sql
from tradetrail.reports import queries as reports
from tradetrail.reports import sql as reports_sql
from tradetrail.sources import queries as sources
from tradetrail.sources import sql as sources_sql
from tradetrail.streaming import queries as streaming
from tradetrail.streaming import sql as streaming_sql

STATEMENTS = {
    operators.staged_transactions: operators_sql.STAGED_TRANSACTIONS,
    operators.insider_flows: operators_sql.INSIDER_FLOWS,
    operators.owner_transactions: operators_sql.OWNER_TRANSACTIONS,
    operators.market_returns: operators_sql.MARKET_RETURNS,
    operators.check_lake_columns: operators_sql.COLUMN_VIOLATIONS,
    operators.check_repeated_grain: operators_sql.REPEATED_GRAINS,
    operators.implausible_transactions: operators_sql.LIMIT_VIOLATIONS,
    sources.parse_form_index: sources_sql.INDEX_ENTRIES,
    sources.index_file_guard: sources_sql.INDEX_VERDICTS,
    sources.rejected_index_files: sources_sql.REJECTED_INDEXES,
    sources.form4_entries: sources_sql.OWNERSHIP_ENTRIES,
    sources.pick_document: sources_sql.SELECTED_DOCUMENTS,
    reports.lake_status: reports_sql.LAKE_STATUS,
    reports.net_flow_kpis: reports_sql.NET_FLOW_KPIS,
    reports.daily_flows_vs_market: reports_sql.DAILY_FLOWS_VS_MARKET,
    reports.notable_trades: reports_sql.NOTABLE_TRADES,
    reports.flow_leaders: reports_sql.FLOW_LEADERS,
    reports.top_net_flows: reports_sql.TOP_NET_FLOWS,
    reports.filing_volume: reports_sql.FILING_VOLUME,
    reports.cluster_buys: reports_sql.CLUSTER_BUYS,
    reports.cluster_buy_history: reports_sql.CLUSTER_HISTORY,
    reports.issuer_info: reports_sql.ISSUER_INFO,
    reports.issuer_running_flow: reports_sql.ISSUER_RUNNING_FLOW,
    reports.issuer_owners: reports_sql.ISSUER_OWNERS,
    reports.issuer_history: reports_sql.ISSUER_HISTORY,
    reports.owner_info: reports_sql.OWNER_INFO,
    reports.owner_by_issuer: reports_sql.OWNER_BY_ISSUER,
    reports.owner_history: reports_sql.OWNER_HISTORY,
    analytics.price_outliers: analytics_sql.PRICE_OUTLIERS,
    analytics.holdings_breaks: analytics_sql.HOLDINGS_BREAKS,
    analytics.latest_holdings: analytics_sql.LATEST_HOLDINGS,
    analytics.issuer_name_history: analytics_sql.ISSUER_NAME_HISTORY,
    analytics.late_filings: analytics_sql.LATE_FILINGS,
    analytics.flows_as_known: analytics_sql.FLOWS_AS_KNOWN,
    analytics.amendment_changes: analytics_sql.AMENDMENT_CHANGES,
    analytics.unmatched_amendments: analytics_sql.UNMATCHED_AMENDMENTS,
    analytics.weekly_flows_vs_market: analytics_sql.WEEKLY_FLOWS_VS_MARKET,
    analytics.trade_market_context: analytics_sql.TRADE_MARKET_CONTEXT,
    analytics.similar_owner_names: analytics_sql.SIMILAR_OWNER_NAMES,
    analytics.issuer_flow_market_correlation: analytics_sql.FLOW_MARKET_CORRELATION,
    analytics.buy_signal_backtest: analytics_sql.RETURNS_AFTER_SIGNALS,
    analytics.short_swing_sales: analytics_sql.SHORT_SWING_SALES,
    plans.missing_partitions: plans_sql.MISSING_PARTITIONS,
    plans.scan_lake: plans_sql.LAKE_INVENTORY,
    plans.daily_notable_export: plans_sql.LARGEST_TRADES_PER_DAY,
    plans.merge_staged_transactions: plans_sql.MERGED_TRANSACTIONS,
    plans.refresh_insider_flows: plans_sql.FLOW_CHANGES,
    plans.refresh_first_buys: plans_sql.FIRST_BUY_CHANGES,
    streaming.stream_supersession: streaming_sql.CURRENT_VERSIONS,
    streaming.stream_filing_volume: streaming_sql.RAW_FILING_VOLUME,
    streaming.stream_insider_flows: streaming_sql.DAILY_FLOWS,
    streaming.stream_first_buys: streaming_sql.FIRST_BUYS,
    streaming.stream_cluster_alerts: streaming_sql.CLUSTER_SPELLS,
}


@pytest.fixture(scope="module", params=["sample_dir", "tangled_dir"])
def comparisons(spark, request):
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(query):
        assert_matches_sql(query(spark, data_dir), data_dir, STATEMENTS[query])

    yield from run_per_param_concurrently(request, "query", compare_with_sql)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
