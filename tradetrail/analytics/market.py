"""Compare insider trading activity with market index returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.dates import week_start
from tradetrail.functions.trades import is_open_market
from tradetrail.operators.groups import with_rank
from tradetrail.operators.marts import aggregate_flows
from tradetrail.operators.series import as_of_join
from tradetrail.schemas import LINE_KEY

# About a month of trading days.
CONTEXT_OBSERVATIONS = 20

MIN_TRADING_DAYS = 10


def _lag_lead_returns(closes_df: DataFrame, position: Column, step: int) -> DataFrame:
    """Compute trailing and forward returns over `step` positions for each `position`.

    Each close is exploded to its own position and those `step` before and after, avoiding a sort.
    """

    def get_value_at_offset(offset: int, col_name: str = "close_level") -> Column:
        return F.max(F.when(F.col("offset") == offset, F.col(col_name)))

    return (
        closes_df.withColumn("offset", F.explode(F.lit([-step, 0, step])))
        .groupBy((position - F.col("offset")).alias("position"))
        .agg(
            get_value_at_offset(0, "observation_date").alias("market_date"),
            get_value_at_offset(0).alias("close_level"),
            (
                F.try_divide(get_value_at_offset(0), get_value_at_offset(-step)) - 1
            ).alias("return_before"),
            (F.try_divide(get_value_at_offset(step), get_value_at_offset(0)) - 1).alias(
                "return_after"
            ),
        )
        .filter(F.col("market_date").isNotNull())
        .drop("position")
    )


def weekly_flows_vs_market(clean_df: DataFrame, closes_df: DataFrame) -> DataFrame:
    """Aggregate market-wide buys and sells by week, with same-week and next-week index returns."""
    transactions_df = clean_df.withColumn(
        "week_start", week_start(F.col("transaction_date"))
    )
    date_col = F.col("observation_date")
    weekly_closes_df = closes_df.groupBy(
        week_start(date_col).alias("observation_date")
    ).agg(F.max_by("close_level", date_col).alias("close_level"))
    returns_df = _lag_lead_returns(weekly_closes_df, F.unix_date(date_col), 7)
    return (
        aggregate_flows(transactions_df, ["week_start"])
        .join(returns_df, F.col("week_start") == F.col("market_date"), "left")
        .select(
            "week_start",
            F.col("buy_value").alias("buys"),
            F.col("sell_value").alias("sells"),
            F.col("distinct_buyers").alias("buyers"),
            F.col("distinct_sellers").alias("sellers"),
            F.col("return_before").alias("market_return"),
            F.col("return_after").alias("next_market_return"),
        )
    )


def trade_market_context(
    clean_df: DataFrame,
    closes_df: DataFrame,
    num_observations: int = CONTEXT_OBSERVATIONS,
) -> DataFrame:
    """As-of join open-market trades to the index close and its trailing and forward returns."""
    date_col = F.col("observation_date")
    ranked_closes_df = with_rank(closes_df, "number", [], F.year(date_col), date_col)
    returns_df = _lag_lead_returns(ranked_closes_df, F.col("number"), num_observations)
    trades_df = clean_df.filter(is_open_market()).select(
        *LINE_KEY, "issuer_cik", "owner_cik", "transaction_code", "transaction_date"
    )
    return as_of_join(trades_df, "transaction_date", returns_df, "market_date")


def flow_market_correlation(flows_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Compute the correlation between each issuer's daily net flow and same-day index returns."""
    flow = F.col("net_flow")
    market_return = F.col("daily_return")
    daily_returns_df = returns_df.filter(market_return.isNotNull()).select(
        "observation_date", market_return
    )
    both_have_variance = (F.min(flow) < F.max(flow)) & (
        F.min(market_return) < F.max(market_return)
    )
    pearson_corr = F.try_divide(
        F.covar_pop(flow, market_return),
        F.stddev_pop(flow) * F.stddev_pop(market_return),
    )
    return (
        flows_df.join(
            daily_returns_df, F.col("transaction_date") == F.col("observation_date")
        )
        .groupBy("issuer_cik")
        .agg(
            F.count("*").alias("trading_days"),
            F.when(both_have_variance, pearson_corr).alias("correlation"),
            F.count_if(F.signum(flow) * F.signum(market_return) < 0).alias(
                "contrarian_days"
            ),
        )
        .filter(F.col("trading_days") >= MIN_TRADING_DAYS)
    )
