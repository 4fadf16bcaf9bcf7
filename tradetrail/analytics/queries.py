"""Entry points that run the research queries on the input tables in `data_dir`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tradetrail import views
from tradetrail.analytics import (
    amendments,
    backtest,
    filers,
    holdings,
    identities,
    market,
    networks,
    prices,
    short_swings,
    sketches,
)
from tradetrail.operators.staging import market_returns
from tradetrail.sources.ownership import owner_rosters
from tradetrail.sources.tables import read_documents, read_lake, read_table
from tradetrail.storage.scratch import materialize
from tradetrail.storage.workspace import Workspace

log = logging.getLogger(__name__)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades priced far from their issuer's monthly median."""
    return prices.price_outliers(views.staged(spark, data_dir))


def holdings_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported holdings that don't reconcile with the prior holding."""
    return holdings.holdings_breaks(views.load_clean_transactions(spark, data_dir))


def latest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insider's latest reported holding of each security, with its value."""
    return holdings.latest_holdings(views.load_clean_transactions(spark, data_dir))


def issuer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names each issuer has filed under, with their validity intervals."""
    return filers.issuer_name_history(read_lake(spark, data_dir))


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original filings that missed the deadline of two business days."""
    partitions_df = read_table(spark, data_dir, "lake_partitions")
    return filers.late_filings(read_lake(spark, data_dir), partitions_df)


def flows_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time history of each issuer's daily net flow."""
    return amendments.flows_as_known(read_lake(spark, data_dir))


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amendment's changes and its delay after the original filing."""
    return amendments.amendment_changes(read_lake(spark, data_dir))


def unmatched_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amended reports whose original and amendment lines don't fully match."""
    return amendments.unmatched_amendments(read_lake(spark, data_dir))


def weekly_flows_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly insider buy and sell totals with market returns."""
    closes_df = views.closes(spark, data_dir)
    return market.weekly_flows_vs_market(
        views.load_clean_transactions(spark, data_dir), closes_df
    )


def trade_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open-market trades with the index close and its trailing and forward returns."""
    return market.trade_market_context(
        views.load_clean_transactions(spark, data_dir), views.closes(spark, data_dir)
    )


def issuer_flow_market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each issuer's daily insider net flow and market returns."""
    returns_df = market_returns(views.closes(spark, data_dir))
    return market.flow_market_correlation(
        views.load_insider_flows(spark, data_dir), returns_df
    )


def buy_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buy, first-buy and cluster-buy signals, and log their hit rates vs. the market."""
    events_df = materialize(
        backtest.buy_signal_backtest(
            views.load_clean_transactions(spark, data_dir),
            views.closes(spark, data_dir),
        )
    )
    for row in sorted(backtest.compute_hit_rates(events_df).collect()):
        log.info(
            "%s, %d days: %d events, %d measured, share beating the market %s", *row
        )
    return events_df


def short_swing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales where the insider bought at a lower price within six months before or after."""
    return short_swings.short_swing_sales(
        views.load_clean_transactions(spark, data_dir)
    )


def linked_page_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issuer and owner page's click depth from the front pages."""
    return networks.compute_click_depths(
        views.transactions(spark, data_dir),
        views.load_trade_flows(spark, data_dir),
        views.get_latest_trade_date(spark, data_dir),
        views.get_latest_purchase_date(spark, data_dir),
    )


def insider_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the issuer-owner graph."""
    return networks.insider_networks(views.load_clean_transactions(spark, data_dir))


def insider_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph centrality of each company and insider."""
    return networks.compute_centrality(views.load_clean_transactions(spark, data_dir))


def joint_filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of owners connected by joint filings."""
    return identities.joint_filer_groups(owner_rosters(read_documents(spark, data_dir)))


def similar_owner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similarly named insiders of an issuer who may be one person with two CIKs."""
    return identities.similar_owner_names(read_lake(spark, data_dir))


def independent_cluster_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster-buying sessions, flagging those that qualify after merging related owners."""
    rosters_df = owner_rosters(read_documents(spark, data_dir))
    name_edges_df = identities.build_similar_name_edges(read_lake(spark, data_dir))
    return identities.count_independent_buyers(
        views.load_clean_transactions(spark, data_dir), name_edges_df, rosters_df
    )


def approx_active_insiders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct insiders, issuers and filings per period from stored daily sketches."""
    summary_table = Workspace.fresh(spark).table("daily_summaries", ["filed_date"])
    summary_table.upsert(sketches.daily_summaries(read_lake(spark, data_dir)))
    return sketches.active_insiders(summary_table.read())


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of open-market prices, share counts and trade values."""
    return sketches.trade_quantiles(views.staged(spark, data_dir))


def approx_frequent_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent issuers and owners (heavy hitters) in the lake."""
    return sketches.frequent_filers(read_lake(spark, data_dir))
