"""Forecast which issuers will have an insider purchase next month, as a cluster-buy watch list."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.trades import is_buy
from tradetrail.models.training import ModelStore, train_and_score

FORECAST_START = dt.date(2026, 1, 1)

_KEY = ["issuer_cik", "month_start"]


def aggregate_issuer_months(lake: DataFrame) -> DataFrame:
    """Count all filings and filings with a purchase per issuer and month.

    Inactive months are zero-filled from the issuer's first month to the lake's latest month.
    """
    month = F.trunc("filed_date", "month")
    active_months = (
        lake.groupBy("issuer_cik", month.alias("month_start"), "accession_number")
        .agg(F.bool_or(is_buy()).alias("buys"))
        .groupBy(*_KEY)
        .agg(F.count("*").alias("filings"), F.count_if("buys").alias("buying_filings"))
    )
    next_active_month = F.lead("month_start").over(
        Window.partitionBy("issuer_cik").orderBy("month_start")
    )
    idle_until = F.coalesce(
        F.add_months(next_active_month, -1), lake.agg(F.max(month)).scalar()
    )
    months = F.sequence(
        "month_start", "idle_until", F.make_ym_interval(months=F.lit(1))
    )
    count_cols = ("filings", "buying_filings")
    is_idle = F.col("idle") > 0
    return (
        active_months.withColumn("idle_until", idle_until)
        .select(
            "issuer_cik", F.posexplode(months).alias("idle", "month_start"), *count_cols
        )
        .withColumns(
            {name: F.when(is_idle, 0).otherwise(F.col(name)) for name in count_cols}
        )
    )


def _build_features() -> dict[str, Column]:
    """Build features from prior months only. Each window partition has one row per month."""
    issuer_window = Window.partitionBy("issuer_cik").orderBy("month_start")

    def trailing_sum(value: Column, lookback_months: int | None = None) -> Column:
        start = (
            Window.unboundedPreceding if lookback_months is None else -lookback_months
        )
        return F.sum(value).over(issuer_window.rowsBetween(start, -1))

    has_buy = F.signum("buying_filings")
    prior_months = trailing_sum(F.lit(1))
    return {
        "odds_of_buying": F.log(
            (trailing_sum(has_buy) + 0.5) / (prior_months - trailing_sum(has_buy) + 1.5)
        ),
        "bought_last_month": trailing_sum(has_buy, 1),
        "bought_last_quarter": trailing_sum(has_buy, 3) / trailing_sum(F.lit(1), 3),
        "buying_pace": F.log(
            (trailing_sum(F.col("buying_filings")) + 0.5) / (prior_months + 2)
        ),
        "filing_pace": F.log(trailing_sum(F.col("filings")) / prior_months),
        "is_new": 1 / prior_months,
    }


def forecast_buying(
    lake: DataFrame, store: ModelStore, forecast_start: dt.date = FORECAST_START
) -> DataFrame:
    """Predict `buy_probability` per issuer-month from `forecast_start`, trained on prior months."""
    features = _build_features()
    is_forecast = F.col("month_start") >= forecast_start
    has_history = F.col("is_new").isNotNull()
    scored = train_and_score(
        aggregate_issuer_months(lake).withColumns(features).filter(has_history),
        store,
        key=_KEY,
        features={name: F.col(name) for name in features},
        label=F.col("buying_filings") > 0,
        is_training=~is_forecast,
        is_held_out=is_forecast,
    )
    forecasts = scored.filter("is_held_out").drop("is_held_out")
    return forecasts.toDF(*_KEY, "had_purchase", "buy_probability")
