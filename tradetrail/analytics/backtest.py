"""Backtest whether issuers outperform the market after insider purchases are disclosed.

The lake only has the share prices that insiders report, so these serve as proxy quotes. Entry is
always after the filing to avoid look-ahead bias. Window inputs are pre-aggregated by day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.frames import union_all
from tradetrail.functions import trades
from tradetrail.operators.groups import lower_median
from tradetrail.operators.marts import get_first_purchases
from tradetrail.operators.series import as_of_join
from tradetrail.reports.clusters import DEFAULT_WINDOW_DAYS, cluster_history
from tradetrail.schemas import GRAIN_KEY, ISSUER_DAY_KEY
from tradetrail.storage.scratch import materialize

HORIZONS = (30, 90)

# Maximum number of days to search forward for an entry or exit quote.
MAX_QUOTE_DELAY_DAYS = 30


def build_signals(clean_df: DataFrame) -> DataFrame:
    """Return one row per issuer and `signal_date` (filing date), with the signals in `names`."""
    buys_df = clean_df.filter(trades.is_buy())
    issuer_window = Window.partitionBy("issuer_cik").orderBy(F.unix_date("window_end"))
    latest_filed_date = F.max("filed_date").over(
        issuer_window.rangeBetween(1 - DEFAULT_WINDOW_DAYS, 0)
    )
    clusters_df = (
        buys_df.groupBy("issuer_cik", F.col("transaction_date").alias("window_end"))
        .agg(F.max("filed_date").alias("filed_date"))
        .withColumn("filed_date", latest_filed_date)
        .join(cluster_history(clean_df), ["issuer_cik", "window_end"], "left_semi")
    )
    events_by_signal = {
        "buy": buys_df,
        "first_buy": get_first_purchases(clean_df),
        "cluster_buy": clusters_df,
    }
    signal_dfs = [
        df.select("issuer_cik", "filed_date", F.lit(name).alias("name"))
        for name, df in events_by_signal.items()
    ]
    by_issuer_day = union_all(signal_dfs).groupBy(
        "issuer_cik", F.col("filed_date").alias("signal_date")
    )
    return by_issuer_day.agg(F.collect_set("name").alias("names"))


def buy_signal_backtest(
    clean_df: DataFrame, closes_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute issuer and market returns per signal and horizon, entering at the next quote."""
    required_cols = [*GRAIN_KEY, "filed_date", "shares", "price_per_share"]
    trades_df = materialize(
        clean_df.filter(trades.is_open_market()).select(*required_cols)
    )
    medians_df = lower_median(
        trades_df.filter(trades.is_positive_price_trade()),
        ISSUER_DAY_KEY,
        "price_per_share",
    )
    quotes_df = as_of_join(
        medians_df, "transaction_date", closes_df, "observation_date"
    ).select(
        "issuer_cik",
        F.col("transaction_date").alias("signal_date"),
        F.struct("transaction_date", "median", "close_level").alias("quote"),
    )

    def get_first_in_range(value: Column, min_days: int, max_days: int) -> Column:
        issuer_window = Window.partitionBy("issuer_cik").orderBy(
            F.unix_date("signal_date")
        )
        return F.min(value).over(issuer_window.rangeBetween(min_days, max_days))

    quote = F.col("quote")
    entry_quote = F.col("trade.quote")
    exit_quotes = F.array(
        *(
            get_first_in_range(quote, days, days + MAX_QUOTE_DELAY_DAYS)
            for days in horizons
        )
    )
    trade = F.when(quote.isNotNull(), F.struct("quote", "exits"))
    exit_quote = F.get("trade.exits", "place")
    issuer_return, market_return = (
        F.try_divide(exit_quote[field], entry_quote[field]) - 1
        for field in ("median", "close_level")
    )
    return (
        quotes_df.unionByName(build_signals(trades_df), allowMissingColumns=True)
        .withColumn("exits", exit_quotes)
        .withColumn("trade", get_first_in_range(trade, 1, MAX_QUOTE_DELAY_DAYS))
        .withColumn("signal_name", F.explode("names"))
        .select("*", F.posexplode(F.lit(list(horizons))).alias("place", "horizon_days"))
        .select(
            "signal_name",
            "issuer_cik",
            "signal_date",
            "horizon_days",
            entry_quote["transaction_date"].alias("entry_date"),
            exit_quote["transaction_date"].alias("exit_date"),
            issuer_return.alias("issuer_return"),
            market_return.alias("market_return"),
            (issuer_return > market_return).alias("beat_market"),
        )
    )


def compute_hit_rates(backtest_df: DataFrame) -> DataFrame:
    """Return total events, measurable events and the hit rate per signal and horizon."""
    return backtest_df.groupBy("signal_name", "horizon_days").agg(
        F.count("*").alias("events"),
        F.count("beat_market").alias("measured"),
        F.avg(F.col("beat_market").cast("int")).alias("beat_share"),
    )
