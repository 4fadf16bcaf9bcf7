"""Entry points that run the models and their checks on the input tables in `data_dir`.

Any output is written to a fresh workspace; the input is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from tradetrail import views
from tradetrail.operators import checks, marts, staging
from tradetrail.sources.tables import read_lake
from tradetrail.storage.workspace import Workspace


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each transaction, with implausible values flagged."""
    return staging.staged_transactions(read_lake(spark, data_dir))


def market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market snapshot with daily returns."""
    return staging.market_returns(views.closes(spark, data_dir))


def insider_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of daily open-market flows per issuer, and read it back."""
    mart = Workspace.fresh(spark).insider_flows
    mart.replace(marts.insider_flows(views.load_clean_transactions(spark, data_dir)))
    return mart.read()


def owner_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of transactions with roles, values and first-buy flags, and read it back."""
    mart = Workspace.fresh(spark).owner_transactions
    mart.replace(
        marts.owner_transactions(views.load_clean_transactions(spark, data_dir))
    )
    return mart.read()


def check_lake_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions that violate a column rule."""
    return checks.find_column_violations(read_lake(spark, data_dir))


def check_repeated_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transactions in the raw lake. Raises if any remain after deduplication."""
    lake = read_lake(spark, data_dir)
    duplicates = checks.find_duplicate_transactions(staging.resolve_amendments(lake))
    checks.assert_no_violations(
        duplicates, "resolution must leave each transaction once"
    )
    return checks.find_duplicate_transactions(lake)


def implausible_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filer errors excluded from the marts. Raises if the owner mart contains any."""
    staged = views.staged(spark, data_dir)
    invalid = checks.find_limit_violations(
        marts.owner_transactions(staging.plausible(staged))
    )
    checks.assert_no_violations(
        invalid, "the owner mart must stay within the plausibility limits"
    )
    return checks.find_limit_violations(staged)
