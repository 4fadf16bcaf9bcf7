"""Detect price outliers that static thresholds miss by comparing trades with peer medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.trades import is_positive_price_trade
from tradetrail.operators.groups import lower_median
from tradetrail.schemas import ISSUER_DAY_KEY, LINE_KEY
from tradetrail.storage.scratch import materialize

MIN_PEERS = 5
OUTLIER_FACTOR = 5


def filter_positive_price_trades(staged_df: DataFrame) -> DataFrame:
    """Select positive-price open-market trades, including implausible ones, and add `month`."""
    return staged_df.filter(is_positive_price_trade()).select(
        *LINE_KEY,
        *ISSUER_DAY_KEY,
        F.trunc("transaction_date", "month").alias("month"),
        "shares",
        "price_per_share",
        "is_implausible",
    )


def compute_peer_medians(trades_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact `median_price` and the `peer_count` for each group of trades."""
    medians_df = lower_median(trades_df, group_cols, "price_per_share")
    return medians_df.toDF(*group_cols, "median_price", "peer_count")


def price_outliers(staged_df: DataFrame) -> DataFrame:
    """Return trades priced far above or below their issuer's monthly median."""
    trades_df = materialize(filter_positive_price_trades(staged_df))
    group_cols = ["issuer_cik", "month"]
    medians_df = compute_peer_medians(trades_df, group_cols).filter(
        F.col("peer_count") >= MIN_PEERS
    )
    price = F.col("price_per_share")
    median = F.col("median_price")
    return (
        trades_df.join(medians_df, group_cols)
        .filter((price > OUTLIER_FACTOR * median) | (median > OUTLIER_FACTOR * price))
        .select(
            *LINE_KEY,
            "issuer_cik",
            "transaction_date",
            price,
            "peer_count",
            median,
            (price / median).alias("price_ratio"),
            "is_implausible",
        )
    )
