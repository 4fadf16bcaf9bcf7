"""The data models as lazy views over the input tables in `data_dir`.

Querying these requires no materialized marts: Spark prunes each plan to the columns, codes and
dates that the query reads.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradetrail.functions.trades import is_buy, is_priced_trade
from tradetrail.operators import marts, staging
from tradetrail.sources.tables import read_lake, read_table


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_closes")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staged_transactions(read_lake(spark, data_dir))


def load_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.plausible(staged(spark, data_dir))


def load_insider_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.insider_flows(load_clean_transactions(spark, data_dir))


def load_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.to_trade_flows(load_clean_transactions(spark, data_dir))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.owner_transactions(load_clean_transactions(spark, data_dir))


def get_latest_trade_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """Return the date of the latest priced trade, used as the end of the front page's windows."""
    return staging.get_latest_clean_date(read_lake(spark, data_dir), is_priced_trade())


def get_latest_purchase_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """Return the date of the latest purchase, used as the end of the cluster screen's windows."""
    return staging.get_latest_clean_date(read_lake(spark, data_dir), is_buy())
