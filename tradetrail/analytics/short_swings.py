"""Detect short-swing profits: sales within six months of the insider's lower-priced purchase.

Avoids a pairwise join of sales and purchases, so the cost per trade does not grow for insiders with
many of both.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions import trades
from tradetrail.operators.groups import magnitude_bucket, compute_rank_offsets
from tradetrail.schemas import LINE_KEY, OWNER_ISSUER_KEY
from tradetrail.storage.scratch import materialize

SHORT_SWING_DAYS = 182

# Sizes of the aligned date bins used to split a sale's matching window.
_BIN_SIZES_DAYS = (1, 8, 64)

_CHEAPEST_FIRST = [
    "price_per_share",
    "transaction_date",
    "filed_date",
    "accession_number",
]


def short_swing_sales(
    clean_df: DataFrame, window_days: int = SHORT_SWING_DAYS
) -> DataFrame:
    """Return sales with a lower-priced purchase within `window_days` before or after.

    Each row includes the number of matching purchases, the cheapest match and its profit.
    """
    price = F.col("price_per_share")
    cheapest_buy = F.col("best")
    is_valid = (
        (F.col("shares") > 0) & (F.col("issuer_cik") != 0) & (F.col("owner_cik") != 0)
    )
    columns = [
        *LINE_KEY,
        *OWNER_ISSUER_KEY,
        "transaction_date",
        "shares",
        "price_per_share",
    ]
    trades_df = materialize(
        clean_df.filter(trades.is_positive_price_trade() & is_valid).select(
            *columns,
            trades.is_buy().alias("is_buy"),
            F.unix_date("transaction_date").alias("day"),
        )
    )

    # Pre-aggregate so the window processes only one row per owner, issuer and day.
    purchase = F.when(
        F.col("is_buy"), F.struct(*_CHEAPEST_FIRST, "transaction_seq", "shares")
    )
    window_spec = (
        Window.partitionBy(*OWNER_ISSUER_KEY)
        .orderBy("day")
        .rangeBetween(-window_days, window_days)
    )
    daily_df = trades_df.groupBy(*OWNER_ISSUER_KEY, "day").agg(
        F.min(purchase).alias("best")
    )
    cheapest_buys_df = materialize(
        daily_df.withColumn("best", F.min(cheapest_buy).over(window_spec)).dropna(
            subset="best"
        )
    )
    sales_df = trades_df.filter("NOT is_buy").join(
        cheapest_buys_df, [*OWNER_ISSUER_KEY, "day"]
    )
    matched_df = materialize(sales_df.filter(cheapest_buy["price_per_share"] < price))

    counts_df = materialize(
        _count_cheaper_purchases(matched_df, trades_df.filter("is_buy"), window_days)
    )
    profit = (price - cheapest_buy["price_per_share"]) * F.least(
        "shares", cheapest_buy["shares"]
    )
    return matched_df.join(
        counts_df, [*OWNER_ISSUER_KEY, "day", "price_per_share"]
    ).select(
        *columns,
        "match_count",
        cheapest_buy["accession_number"].alias("buy_accession"),
        cheapest_buy["transaction_date"].alias("buy_date"),
        cheapest_buy["price_per_share"].alias("buy_price"),
        profit.alias("swing_profit"),
    )


def _date_bin(day: Column, size: int) -> Column:
    return F.struct(
        (day - F.pmod(day, size)).alias("start"), F.lit(size).alias("length")
    )


def _split_range_into_bins(start_day: Column, end_day: Column) -> Column:
    """Split an inclusive day range into the largest disjoint aligned bins that fit."""

    def find_largest_bin(day: Column) -> Column:
        candidates = [
            (_date_bin(day, size), size) for size in reversed(_BIN_SIZES_DAYS)
        ]
        return F.coalesce(
            *(
                F.when(b["start"].between(start_day, end_day - size + 1), b)
                for b, size in candidates
            )
        )

    bin_starts = F.filter(
        F.sequence(start_day, end_day),
        lambda day: find_largest_bin(day)["start"] == day,
    )
    return F.transform(bin_starts, find_largest_bin)


def _count_cheaper_purchases(
    sales_df: DataFrame, purchases_df: DataFrame, window_days: int
) -> DataFrame:
    """Compute `match_count` for each distinct owner, issuer, sale day and sale price.

    Each purchase falls in one date bin (`stretch`) of each size, and a sale's window spans a few
    dozen bins. Within each bin, a running count ordered by price gives the cheaper purchases.
    """
    day, price_col = F.col("day"), "price_per_share"
    sale_key = [*OWNER_ISSUER_KEY, "day", price_col]
    bin_price_key = [*OWNER_ISSUER_KEY, "stretch", price_col]
    sale_bin = F.explode(_split_range_into_bins(day - window_days, day + window_days))
    binned_sales_df = materialize(
        sales_df.select(*sale_key).distinct().withColumn("stretch", sale_bin)
    )
    purchase_bin = F.explode(
        F.array(*(_date_bin(day, size) for size in _BIN_SIZES_DAYS))
    )
    binned_trades_df = (
        purchases_df.select(
            *OWNER_ISSUER_KEY,
            purchase_bin.alias("stretch"),
            price_col,
            F.lit(1).alias("buys"),
        )
        .union(binned_sales_df.select(*bin_price_key, F.lit(0)))
        .withColumn("block", magnitude_bucket(F.col(price_col)))
    )
    running_counts_df = compute_rank_offsets(
        binned_trades_df,
        [*OWNER_ISSUER_KEY, "stretch"],
        "block",
        [price_col],
        weight="buys",
    )
    return (
        binned_sales_df.join(running_counts_df, bin_price_key)
        .groupBy(*sale_key)
        .agg(F.sum("rows_before").alias("match_count"))
    )
