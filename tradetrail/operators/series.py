"""Joins to a daily time series. Spark broadcasts the series if it fits the broadcast threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.operators.groups import with_lag
from tradetrail.storage.scratch import materialize


def with_close(df: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the `close_level` for the exact `transaction_date`, using the max for duplicate dates."""
    daily_closes = closes.groupBy(
        F.col("observation_date").alias("transaction_date")
    ).agg(F.max("close_level").alias("close_level"))
    joined = df.join(daily_closes, "transaction_date", "left")
    return joined.select(*df.columns, "close_level")


def as_of_join(
    df: DataFrame, date_col: str, series: DataFrame, series_date_col: str
) -> DataFrame:
    """Left join each row to the latest `series` row on or before its date.

    `series` must have one row per date. It is forward-filled to daily frequency, which turns the
    range join into an equi-join. Dates past the end of the series match its last row.
    """
    date = F.col(series_date_col)
    series_with_age = series.withColumn("_age", -F.unix_date(date))
    intervals = with_lag(
        series_with_age, "_next", series_date_col, [], -F.year(date), ["_age"]
    )
    days = F.sequence(date, F.coalesce(F.date_sub("_next", 1), date))
    # Materialize because the planner can't estimate how many rows the gaps will explode into.
    filled = materialize(
        intervals.select(F.explode(days).alias("_day"), *series.columns)
    )
    keyed = df.withColumn("_day", F.least(date_col, series.agg(F.max(date)).scalar()))
    return keyed.join(filled, "_day", "left").drop("_day")
