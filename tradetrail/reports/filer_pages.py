"""Issuer and owner page datasets, built from the owner mart. Each page filters them to one CIK.

Display order is stored in `sort_rank`, since row order is not preserved in storage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions import links, trades
from tradetrail.operators.groups import magnitude_bucket, with_colocated_rank
from tradetrail.schemas import ISSUER_DAY_KEY, LINE_KEY, OWNER_ISSUER_KEY
from tradetrail.storage.scratch import materialize


def issuer_info(transactions: DataFrame) -> DataFrame:
    """Return each issuer's name, symbol and external links."""
    issuers = transactions.groupBy("issuer_cik").agg(*trades.issuer_labels())
    return issuers.select(
        "*", links.filings_link(F.col("issuer_cik")), links.quote_link()
    )


def owner_info(transactions: DataFrame) -> DataFrame:
    """Return each insider's name, distinct roles across all issuers, and filings link."""
    min_owner_name = F.min("owner_name").alias("owner_name")
    return (
        transactions.groupBy("owner_cik", "owner_role")
        .agg(min_owner_name)
        .groupBy("owner_cik")
        .agg(
            min_owner_name,
            F.array_join(F.sort_array(F.collect_list("owner_role")), " · ").alias(
                "owner_roles"
            ),
            F.count("*").alias("role_count"),
        )
        .select("*", links.filings_link(F.col("owner_cik")))
    )


def issuer_running_flow(transactions: DataFrame) -> DataFrame:
    """Compute each issuer's daily and cumulative net flow, aggregating by day before windowing."""
    issuer_window = Window.partitionBy("issuer_cik").orderBy("transaction_date")
    return (
        transactions.filter(trades.is_open_market())
        .groupBy(*ISSUER_DAY_KEY)
        .agg(F.sum("signed_value").alias("net"))
        .withColumn("cumulative_net", F.sum("net").over(issuer_window))
    )


def aggregate_by_role(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by issuer, owner and role.

    `owner_info` returns the same result for this output as for the underlying transactions.
    """
    return transactions.groupBy("issuer_cik", "owner_cik", "owner_role").agg(
        F.min("owner_name").alias("owner_name"),
        *trades.issuer_labels(),
        trades.value_bought().alias("bought"),
        trades.value_sold().alias("sold"),
        F.sum("signed_value").alias("net"),
        F.max("transaction_date").alias("last_activity"),
    )


def roll_up_roles(role_totals: DataFrame) -> DataFrame:
    """Roll up `aggregate_by_role` output to one row per owner and issuer.

    The result is materialized because ranks must be matched on identical sums.
    """
    totals = role_totals.groupBy(*OWNER_ISSUER_KEY).agg(
        *(F.min(name).alias(name) for name in ("owner_name", "owner_role")),
        *trades.issuer_labels(),
        *(F.sum(name).alias(name) for name in ("bought", "sold", "net")),
        F.max("last_activity").alias("last_activity"),
    )
    return materialize(totals)


def aggregate_by_owner_issuer(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions to one row per owner and issuer."""
    return roll_up_roles(aggregate_by_role(transactions))


def _rank_by_turnover(
    pairs: DataFrame, partition_key: str, *columns: Column | str
) -> DataFrame:
    turnover = F.coalesce("bought", F.lit(0.0)) + F.coalesce("sold", F.lit(0.0))
    ranked = with_colocated_rank(
        pairs, "sort_rank", partition_key, magnitude_bucket(-turnover), -turnover
    )
    return ranked.select(partition_key, *columns, "sort_rank")


def issuer_owners(pairs: DataFrame) -> DataFrame:
    """Rank each issuer's insiders by descending turnover, from `aggregate_by_owner_issuer`."""
    display_columns = [
        "owner_cik",
        "owner_name",
        "owner_role",
        "bought",
        "sold",
        "last_activity",
    ]
    return _rank_by_turnover(pairs, "issuer_cik", *display_columns, links.owner_link())


def owner_by_issuer(pairs: DataFrame) -> DataFrame:
    """Rank each insider's positions by descending turnover, from `aggregate_by_owner_issuer`."""
    display_columns = [
        "issuer_cik",
        "issuer_name",
        "issuer_symbol",
        "bought",
        "sold",
        "net",
        "last_activity",
    ]
    return _rank_by_turnover(pairs, "owner_cik", *display_columns, links.issuer_link())


def _build_transaction_history(
    transactions: DataFrame, partition_key: str, label: str, *tiebreakers: Column
) -> DataFrame:
    newest_first = -F.unix_date("transaction_date")
    return with_colocated_rank(
        transactions, "sort_rank", partition_key, newest_first, *tiebreakers
    ).select(
        partition_key,
        "sort_rank",
        *LINE_KEY,
        "transaction_date",
        label,
        "transaction_code",
        "acquired_disposed",
        "shares",
        "price_per_share",
        "gross_value",
        links.first_buy_badge(),
        links.filing_link(),
    )


def issuer_history(transactions: DataFrame) -> DataFrame:
    """Return each issuer's transactions, ranked newest first and then by owner name."""
    return _build_transaction_history(
        transactions, "issuer_cik", "owner_name", F.col("owner_name")
    )


def owner_history(transactions: DataFrame) -> DataFrame:
    """Return each insider's transactions across all issuers, ranked newest first."""
    return _build_transaction_history(transactions, "owner_cik", "issuer_symbol")
