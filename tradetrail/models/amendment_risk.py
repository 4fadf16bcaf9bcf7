"""Predict which new filings will soon be amended, so their figures can be marked as provisional."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions import trades
from tradetrail.models.training import ModelStore, train_and_score
from tradetrail.operators.checks import SIDES
from tradetrail.operators.groups import salted_join, top_per_group
from tradetrail.storage.scratch import ScratchSpace

LABEL_HORIZON_DAYS = 30

# The gap lets the last training labels mature before the holdout period starts.
TRAIN_BEFORE = dt.date(2025, 10, 1)
HOLDOUT_START = dt.date(2025, 11, 1)

# Prior pseudo-counts that smooth the amendment rate of filing agents with little history.
PRIOR_AMENDED = 1
PRIOR_FILINGS = 30

_REPORT_KEY = ["issuer_cik", "owner_cik", "period_of_report"]


def _risk_indicators() -> dict[str, Column]:
    return {
        "has_bad_side": ~F.col("acquired_disposed").isin(*SIDES),
        "has_odd_code": ~F.col("transaction_code").rlike(r"\A[A-Z]\z"),
        "has_implausible": trades.is_implausible(),
        "has_no_shares": F.col("shares").isNull(),
        "has_unpriced_trade": trades.is_open_market()
        & F.col("price_per_share").isNull(),
        "has_future_date": F.col("transaction_date") > F.col("filed_date"),
        "has_trade": trades.is_open_market(),
        "has_large_holder": F.col("is_ten_percent_owner"),
    }


def _get_original_filings(lake: DataFrame) -> DataFrame:
    """Return one row per original filing, aggregated from the rows of its earliest `filed_date`."""
    listings = (
        lake.filter(~F.col("is_amendment"))
        .groupBy("accession_number", "filed_date")
        .agg(
            *(F.min(name).alias(name) for name in _REPORT_KEY),
            F.max("transaction_seq").alias("last_line"),
            F.min("transaction_date").alias("first_trade"),
            *(
                F.bool_or(indicator).alias(name)
                for name, indicator in _risk_indicators().items()
            ),
        )
    )
    filing_window = Window.partitionBy("accession_number")
    listings = listings.withColumns(
        {name: F.min(name).over(filing_window) for name in _REPORT_KEY}
    )
    return top_per_group(listings, ["accession_number"], ["filed_date"], 1, "place")


def label_filings(lake: DataFrame) -> DataFrame:
    """Label original filings with `was_amended`, which is null until the horizon has passed."""
    filings = _get_original_filings(lake)
    filed_date = F.col("filed_date")
    # Deduplicate by date, since a report can be amended many times in one day.
    amendments = (
        lake.filter("is_amendment")
        .groupBy(*_REPORT_KEY)
        .agg(F.collect_set(filed_date).alias("dates"))
    )
    amended_in_horizon = F.exists(
        "dates",
        lambda date: F.datediff(date, filed_date).between(0, LABEL_HORIZON_DAYS),
    )
    is_label_mature = (
        F.date_add(filed_date, LABEL_HORIZON_DAYS)
        <= lake.agg(F.max(filed_date)).scalar()
    )
    return (
        salted_join(
            filings, amendments, _REPORT_KEY, ["accession_number"], "left", salts=2
        )
        .withColumn(
            "was_amended", F.when(is_label_mature, amended_in_horizon.eqNullSafe(True))
        )
        .drop("dates")
    )


def _with_agent_amendment_rate(filings: DataFrame, is_training: Column) -> DataFrame:
    """Add the agent's smoothed amendment rate on training filings, excluding the row's own day."""
    label = F.when(is_training, F.col("was_amended"))
    agent_window = Window.partitionBy("agent")
    filings = filings.withColumn("agent", F.substring_index("accession_number", "-", 1))

    def sum_other_days(name: str) -> Column:
        return F.sum(name).over(agent_window) - F.col(name)

    rate = (sum_other_days("amended") + PRIOR_AMENDED) / (
        sum_other_days("labelled") + PRIOR_FILINGS
    )
    agent_rates = (
        filings.groupBy("agent", "filed_date")
        .agg(F.count(label).alias("labelled"), F.count_if(label).alias("amended"))
        .select("agent", "filed_date", rate.alias("agent_rate"))
    )
    return filings.join(agent_rates, ["agent", "filed_date"])


def _build_features() -> dict[str, Column]:
    delay_days = F.datediff("filed_date", "first_trade")
    return {
        "agent_record": F.log("agent_rate"),
        "lines": F.log1p("last_line"),
        "is_late": delay_days > 5,
        "is_a_year_late": delay_days > 365,
        **{name: F.col(name) for name in _risk_indicators()},
    }


def score_amendment_risk(
    lake: DataFrame,
    store: ModelStore,
    train_before: dt.date = TRAIN_BEFORE,
    holdout_start: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Compute a `risk_score` for each original filing from its rows and its agent's history."""
    key = ["accession_number", "filed_date"]
    is_training = F.col("filed_date") < train_before
    with ScratchSpace(lake.sparkSession) as scratch:
        scored = train_and_score(
            _with_agent_amendment_rate(scratch.save(label_filings(lake)), is_training),
            store,
            key=key,
            features=_build_features(),
            label=F.col("was_amended"),
            is_training=is_training,
            is_held_out=F.col("filed_date") >= holdout_start,
        )
    return scored.toDF(*key, "was_amended", "is_held_out", "risk_score")
