"""Dashboard datasets computed directly from the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tradetrail import views
from tradetrail.reports import clusters, filer_pages, front_page


def lake_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake summary statistics and the end dates of the trailing windows."""
    return front_page.lake_status(views.load_clean_transactions(spark, data_dir))


def net_flow_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buys, sells, net flow and the active issuer count for the trailing 30 days."""
    flows = views.load_trade_flows(spark, data_dir)
    return front_page.net_flow_kpis(flows, views.get_latest_trade_date(spark, data_dir))


def daily_flows_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily buy and sell totals with the market index close for the trailing 30 days."""
    flows = views.load_trade_flows(spark, data_dir)
    closes = views.closes(spark, data_dir)
    return front_page.daily_flows_vs_market(
        flows, closes, views.get_latest_trade_date(spark, data_dir)
    )


def notable_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest open-market trades of the trailing week."""
    transactions = views.transactions(spark, data_dir)
    return front_page.notable_trades(
        transactions, views.get_latest_trade_date(spark, data_dir)
    )


def flow_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's flows over the trailing 30 and 90 days."""
    flows = views.load_trade_flows(spark, data_dir)
    return front_page.flow_leaders(flows, views.get_latest_trade_date(spark, data_dir))


def top_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten issuers by net buying and by net selling for each window."""
    return front_page.top_net_flows(flow_leaders(spark, data_dir))


def filing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings included in the marts, by filed date."""
    return front_page.filing_volume(views.load_clean_transactions(spark, data_dir))


def cluster_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issuers bought by multiple insiders in the trailing 7, 14 and 30 days."""
    transactions = views.transactions(spark, data_dir)
    return clusters.cluster_buys(
        transactions, views.get_latest_purchase_date(spark, data_dir)
    )


def cluster_buy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer and date that would have triggered the 14-day cluster screen."""
    return clusters.cluster_history(views.load_clean_transactions(spark, data_dir))


def issuer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issuer directory."""
    return filer_pages.issuer_info(views.transactions(spark, data_dir))


def issuer_running_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's daily and cumulative net flow."""
    return filer_pages.issuer_running_flow(views.transactions(spark, data_dir))


def issuer_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's insiders with their buy and sell totals."""
    return filer_pages.issuer_owners(
        filer_pages.aggregate_by_owner_issuer(views.transactions(spark, data_dir))
    )


def issuer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's transactions, ranked newest first."""
    return filer_pages.issuer_history(views.transactions(spark, data_dir))


def owner_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insider directory."""
    return filer_pages.owner_info(views.transactions(spark, data_dir))


def owner_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insider's net position per issuer."""
    return filer_pages.owner_by_issuer(
        filer_pages.aggregate_by_owner_issuer(views.transactions(spark, data_dir))
    )


def owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insider's transactions, ranked newest first."""
    return filer_pages.owner_history(views.transactions(spark, data_dir))
