"""Staging models: transactions deduplicated to their current version, and daily market returns."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.dates import in_trailing_window
from tradetrail.functions.trades import is_implausible
from tradetrail.operators.groups import latest_per_group, with_lag
from tradetrail.schemas import GRAIN_KEY

# Deduplication order: amendments first, then the latest filing. An amendment therefore takes
# precedence even over an original that was filed after it.
PRECEDENCE = ["is_amendment", "filed_date", "accession_number"]


def resolve_amendments(lake: DataFrame) -> DataFrame:
    """Deduplicate on the grain key, dropping superseded versions. The lake is not modified.

    Partial deduplication happens before the shuffle. Downstream filters on grain columns, such as
    the code or trade date, are pushed down to the scan; a filter on `filed_date` correctly is not.
    """
    return latest_per_group(lake, GRAIN_KEY, PRECEDENCE)


def staged_transactions(lake: DataFrame) -> DataFrame:
    """Deduplicate and add `is_implausible`. Flagged rows are kept and supersede older versions."""
    return resolve_amendments(lake).withColumn("is_implausible", is_implausible())


def plausible(staged: DataFrame) -> DataFrame:
    """Filter out implausible staged rows, leaving those eligible for the marts."""
    return staged.filter(~F.col("is_implausible")).drop("is_implausible")


def clean_transactions(lake: DataFrame) -> DataFrame:
    return plausible(staged_transactions(lake))


def get_latest_clean_date(lake: DataFrame, predicate: Column) -> dt.date | None:
    """Return the latest date of a clean row matching `predicate`, for when no mart is stored.

    All versions of a transaction share its date, so the most recent raw dates can be deduplicated
    on their own. Falls back to the whole lake only if all of their matching rows were superseded.
    """
    date = F.col("transaction_date")
    max_raw_date = (
        lake.filter(predicate & ~is_implausible()).agg(F.max(date)).first()[0]
    )
    if max_raw_date is None:
        return None

    def get_max_date(df: DataFrame) -> dt.date | None:
        return clean_transactions(df).filter(predicate).agg(F.max(date)).first()[0]

    return get_max_date(
        lake.filter(in_trailing_window(date, max_raw_date, 30))
    ) or get_max_date(lake)


def market_returns(closes: DataFrame) -> DataFrame:
    """Add each close's `daily_return`, which is null for the first close and after a close of 0."""
    order = ["observation_date", "close_level"]
    year = F.year("observation_date")
    lagged = with_lag(closes, "previous_close", "close_level", [], year, order)
    daily_return = F.try_divide("close_level", "previous_close") - 1
    return lagged.select(
        "observation_date", "close_level", daily_return.alias("daily_return")
    )
