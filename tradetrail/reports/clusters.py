"""Cluster buys: several insiders buying the same issuer within a short period.

Purchases by multiple insiders are a stronger signal than a single purchase, which may be noise.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions import links, trades
from tradetrail.functions.dates import in_trailing_window
from tradetrail.operators.groups import magnitude_bucket, top_per_group, with_rank
from tradetrail.reports.front_page import explode_trailing_windows
from tradetrail.schemas import ISSUER_DAY_KEY, OWNER_ISSUER_KEY
from tradetrail.storage.scratch import materialize

# Cluster thresholds: minimum distinct buyers and minimum combined purchase value in dollars.
MIN_BUYERS = 2
MIN_PURCHASE_VALUE = 1e5

SCREEN_WINDOWS = (7, 14, 30)
DEFAULT_WINDOW_DAYS = 14
MAX_DISPLAY_NAMES = 4

_LABEL_COLUMNS = ["issuer_name", "issuer_symbol", "owner_name"]
_SCREEN_COLUMNS = [
    *OWNER_ISSUER_KEY,
    *_LABEL_COLUMNS,
    "transaction_date",
    "transaction_code",
    "gross_value",
    "is_first_buy",
]


def _is_cluster() -> Column:
    return (F.col("buyers") >= MIN_BUYERS) & (
        F.col("total_bought") >= MIN_PURCHASE_VALUE
    )


def screen_clusters(
    transactions: DataFrame,
    through: dt.date | None,
    windows: Sequence[int] = SCREEN_WINDOWS,
) -> DataFrame:
    """Return issuers with a cluster per trailing window. `through` is the latest purchase date."""
    return (
        explode_trailing_windows(transactions.filter(trades.is_buy()), through, windows)
        .groupBy("window_days", "issuer_cik")
        .agg(
            *trades.issuer_labels(),
            F.count_distinct("owner_cik").alias("buyers"),
            F.count_if("is_first_buy").alias("first_buys"),
            F.sum("gross_value").alias("total_bought"),
            F.max("transaction_date").alias("latest_buy"),
        )
        .filter(_is_cluster())
    )


def cluster_buys(
    transactions: DataFrame,
    through: dt.date | None,
    windows: Sequence[int] = SCREEN_WINDOWS,
) -> DataFrame:
    """Rank the `screen_clusters` output by purchase value and list the first few buyer names."""
    cluster_key = ["window_days", "issuer_cik"]
    is_recent = in_trailing_window(F.col("transaction_date"), through, max(windows))
    purchases = materialize(
        transactions.filter(trades.is_buy() & is_recent).select(*_SCREEN_COLUMNS)
    )
    buyer_names = (
        explode_trailing_windows(purchases, through, windows)
        .select(*cluster_key, "owner_name")
        .distinct()
    )
    display_names = (
        top_per_group(
            buyer_names, cluster_key, ["owner_name"], MAX_DISPLAY_NAMES, "place"
        )
        .groupBy(*cluster_key)
        .agg(
            F.array_join(F.sort_array(F.collect_list("owner_name")), ", ").alias(
                "names"
            )
        )
    )
    clusters = materialize(
        screen_clusters(purchases, through, windows).join(display_names, cluster_key)
    )
    total = F.col("total_bought")
    sort_keys = [
        magnitude_bucket(-total),
        -total,
        -F.col("buyers"),
        F.col("issuer_cik"),
    ]
    truncation_suffix = F.when(F.col("buyers") > MAX_DISPLAY_NAMES, ", …").otherwise("")
    return with_rank(clusters, "cluster_rank", ["window_days"], *sort_keys).select(
        *cluster_key,
        F.col("cluster_rank").cast("int"),
        "issuer_name",
        "issuer_symbol",
        "buyers",
        "first_buys",
        "total_bought",
        "latest_buy",
        F.concat("names", truncation_suffix).alias("who"),
        links.issuer_link(),
    )


def _aggregate_daily_purchases(transactions: DataFrame) -> DataFrame:
    """Aggregate purchases to one row per owner, issuer and day."""
    return (
        transactions.filter(trades.is_buy())
        .groupBy(*OWNER_ISSUER_KEY, "transaction_date")
        .agg(
            F.count("*").alias("purchases"), trades.value_bought().alias("total_bought")
        )
    )


def cluster_history(
    transactions: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Screen clean transactions for clusters on every purchase date in each issuer's history.

    The rolling distinct buyer count is a running sum of deltas, which avoids collecting sets: +1
    when an owner not already in the window buys, and -1 `window_days` days after their last
    purchase. Each window partition has at most one row per date.
    """
    day = F.col("day")
    owner_window = Window.partitionBy(*OWNER_ISSUER_KEY).orderBy(day)
    gap_before = day - F.lag(day).over(owner_window)
    gap_after = F.lead(day).over(owner_window) - day
    flagged_purchases = (
        _aggregate_daily_purchases(transactions)
        .withColumn("day", F.unix_date("transaction_date"))
        .withColumns(
            {
                "first_buys": F.when(gap_before.isNull(), F.col("purchases")).otherwise(
                    0
                ),
                "enters": F.when(gap_before < window_days, 0).otherwise(1),
                "leaves": F.when(gap_after < window_days, 0).otherwise(1),
            }
        )
    )
    measures = ("purchases", "first_buys", "total_bought")
    is_purchase = F.col("delay") == 0
    daily = (
        flagged_purchases.withColumn("delay", F.explode(F.lit([0, window_days])))
        .groupBy("issuer_cik", (day + F.col("delay")).alias("day"))
        .agg(
            F.sum(
                F.when(is_purchase, F.col("enters")).otherwise(-F.col("leaves"))
            ).alias("change"),
            *(F.sum(F.when(is_purchase, F.col(name))).alias(name) for name in measures),
        )
    )
    issuer_window = Window.partitionBy("issuer_cik").orderBy(day)
    rolling_totals = daily.select(
        "issuer_cik",
        F.when(F.col("purchases") > 0, F.date_from_unix_date(day)).alias("window_end"),
        F.sum("change").over(issuer_window).alias("buyers"),
        *(
            F.sum(name).over(issuer_window.rangeBetween(1 - window_days, 0)).alias(name)
            for name in measures
        ),
    )
    return rolling_totals.filter(F.col("window_end").isNotNull() & _is_cluster())


def sessionize_purchases(
    transactions: DataFrame, gap_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Assign owners' daily purchases to per-issuer sessions, identified by `spell_start`.

    A gap of at least `gap_days` days starts a new session. Expects clean transactions.
    """
    daily_purchases = _aggregate_daily_purchases(transactions)
    day = F.col("transaction_date")
    issuer_window = Window.partitionBy("issuer_cik").orderBy(day)
    is_same_session = F.datediff(day, F.lag(day).over(issuer_window)) < gap_days
    sessions = (
        daily_purchases.select(*ISSUER_DAY_KEY)
        .distinct()
        .withColumn("opens", F.when(is_same_session, None).otherwise(day))
        .select(
            *ISSUER_DAY_KEY, F.max("opens").over(issuer_window).alias("spell_start")
        )
    )
    return daily_purchases.join(sessions, ISSUER_DAY_KEY)


def summarise_sessions(purchases: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate `sessionize_purchases` output per session, with any extra `measures`.

    Only sessions that meet the cluster thresholds are returned.
    """
    return (
        purchases.groupBy("issuer_cik", "spell_start")
        .agg(
            F.max("transaction_date").alias("spell_end"),
            F.count_distinct("owner_cik").alias("buyers"),
            F.sum("purchases").alias("purchases"),
            F.sum("total_bought").alias("total_bought"),
            *measures,
        )
        .filter(_is_cluster())
    )


def cluster_spells(transactions: DataFrame) -> DataFrame:
    """Return one row per issuer and cluster-buying session in the clean transactions."""
    return summarise_sessions(sessionize_purchases(transactions))
