"""Front page datasets: status line, trailing totals, largest trades and leaderboards.

Trailing windows end on the latest trade date in the data, not on today's date. That date is passed
in as the literal `through`, so that the date filter is pushed down to the scan.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions import links, trades
from tradetrail.functions.dates import in_trailing_window
from tradetrail.operators.groups import top_per_group
from tradetrail.operators.series import with_close

KPI_DAYS = 30
NOTABLE_DAYS = 7
LEADER_WINDOWS = (30, 90)
BOARD_SIZE = 10

# Grouping key that combines a filing's lines into one trade. Also the tiebreak order for ranking.
TRADE = [
    "accession_number",
    "transaction_code",
    "transaction_date",
    "issuer_cik",
    "owner_cik",
    "owner_name",
]


def lake_status(transactions: DataFrame) -> DataFrame:
    """Return one row with the owner mart's counts and the end dates of the trailing windows."""
    day = F.col("transaction_date")
    return transactions.agg(
        F.max(day).alias("through_date"),
        F.count("*").alias("rows_total"),
        F.count_distinct("issuer_cik").alias("issuers_total"),
        F.max(F.when(trades.is_priced_trade(), day)).alias("flows_through_date"),
        F.max(F.when(trades.is_buy(), day)).alias("buys_through_date"),
    )


def explode_trailing_windows(
    rows: DataFrame, through: dt.date | None, windows: Sequence[int]
) -> DataFrame:
    """Emit each row once per trailing window that contains it, tagged with `window_days`."""
    day = F.col("transaction_date")
    return (
        rows.filter(in_trailing_window(day, through, max(windows)))
        .withColumn("window_days", F.explode(F.lit(list(windows))))
        .filter(in_trailing_window(day, through, F.col("window_days")))
    )


def _flow_aggregates() -> list[Column]:
    return [
        F.sum("buy_value").alias("buys"),
        F.sum("sell_value").alias("sells"),
        F.sum("net_flow").alias("net"),
    ]


def net_flow_kpis(
    flows: DataFrame, through: dt.date | None, days: int = KPI_DAYS
) -> DataFrame:
    """Return one row with the trailing window's buys, sells, net flow and active issuer count."""
    recent_flows = flows.filter(
        in_trailing_window(F.col("transaction_date"), through, days)
    )
    return recent_flows.agg(
        *_flow_aggregates(), F.count_distinct("issuer_cik").alias("issuers")
    )


def daily_flows_vs_market(
    flows: DataFrame, closes: DataFrame, through: dt.date | None, days: int = KPI_DAYS
) -> DataFrame:
    """Return recent daily buy and sell totals in long format, joined to each day's index close."""
    daily_flows = (
        flows.filter(in_trailing_window(F.col("transaction_date"), through, days))
        .groupBy("transaction_date")
        .agg(F.sum("buy_value").alias("Buys"), F.sum("sell_value").alias("Sells"))
        .unpivot("transaction_date", ["Buys", "Sells"], "side", "flow_value")
    )
    return with_close(daily_flows, closes)


def notable_trades(
    transactions: DataFrame,
    through: dt.date | None,
    days: int = NOTABLE_DAYS,
    size: int = BOARD_SIZE,
) -> DataFrame:
    """Return the largest open-market trades in the trailing window, with badges and links."""
    is_recent = in_trailing_window(F.col("transaction_date"), through, days)
    sort_keys = [F.desc_nulls_last("trade_value"), *TRADE]
    top_trades = (
        transactions.filter(trades.is_open_market() & is_recent)
        .groupBy(*TRADE)
        .agg(
            F.sum("gross_value").alias("trade_value"),
            F.bool_or("is_first_buy").alias("is_first_buy"),
            F.min("issuer_symbol").alias("issuer_symbol"),
        )
        .orderBy(*sort_keys)
        .limit(size)
    )
    return top_trades.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("trade_rank"),
        "accession_number",
        "transaction_code",
        "transaction_date",
        "issuer_cik",
        "issuer_symbol",
        "owner_cik",
        "owner_name",
        "trade_value",
        links.first_buy_badge(),
        links.issuer_link(),
        links.owner_link(),
        links.filing_link(),
    )


def flow_leaders(
    flows: DataFrame, through: dt.date | None, windows: Sequence[int] = LEADER_WINDOWS
) -> DataFrame:
    """Aggregate buys, sells and net flow per active issuer and trailing window."""
    return (
        explode_trailing_windows(flows, through, windows)
        .groupBy("window_days", "issuer_cik")
        .agg(*trades.issuer_labels(), *_flow_aggregates())
        .select("*", links.issuer_link())
    )


def top_net_flows(leaders: DataFrame, size: int = BOARD_SIZE) -> DataFrame:
    """Return the issuers with the highest (`buying`) and lowest (`selling`) net flow per window."""
    leaderboards = leaders.withColumn("board", F.explode(F.lit(["buying", "selling"])))
    sort_key = F.when(F.col("board") == "buying", -F.col("net")).otherwise(F.col("net"))
    group_key = ["window_days", "board"]
    return top_per_group(
        leaderboards, group_key, [sort_key, "issuer_cik"], size, "board_rank"
    ).select(
        *group_key,
        "board_rank",
        "issuer_cik",
        "issuer_name",
        "issuer_symbol",
        "buys",
        "sells",
        "net"
    )


def filing_volume(transactions: DataFrame) -> DataFrame:
    """Count distinct filings per filed date, including only those with rows still in the marts."""
    filing_count = F.count_distinct("accession_number").alias("filings")
    return transactions.groupBy("filed_date").agg(filing_count)
