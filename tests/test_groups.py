"""Check that skew-safe group operations match the equivalent standard window or join."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.brute_force import grouped
from tests.support.builders import day
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tradetrail.frames import local_frame
from tradetrail.functions.dates import weekdays_between
from tradetrail.operators import groups
from tradetrail.operators.series import as_of_join


@pytest.fixture(scope="module")
def rows(spark):
    """Return data with one hot key and amounts with many ties, both signs and extreme magnitudes."""
    choice = random.Random(3).choice
    amounts = [
        0.0,
        -0.0,
        1e-300,
        -1e-300,
        1e300,
        -5.0,
        *(100 + n / 7 for n in range(30)),
    ]
    data = [
        (n, choice([0] * 9 + [1, 2, n]), choice(amounts), choice([None, n]))
        for n in range(600)
    ]
    return local_frame(spark, data, "id int, key int, amount double, note int")


def test_rank_matches_window_rank(rows):
    amount = F.col("amount")
    ranked_df = groups.with_rank(
        rows, "rank", ["key"], groups.magnitude_bucket(-amount), -amount
    )
    expected_rank = F.rank().over(
        Window.partitionBy("key").orderBy((amount + 0.0).desc())
    )
    assert collect_sorted_tuples(ranked_df, "id", "rank") == collect_sorted_tuples(
        rows, "id", expected_rank
    )


def test_global_rank_ordered_by_block_only(rows):
    ranked_df = groups.with_rank(rows, "rank", [], F.col("key"))
    assert collect_sorted_tuples(ranked_df, "id", "rank") == collect_sorted_tuples(
        rows, "id", F.rank().over(Window.orderBy("key"))
    )


def test_lower_median(rows):
    expected = [
        (key, statistics.median_low(row["amount"] for row in group), len(group))
        for key, group in sorted(grouped(collect_dicts(rows), "key").items())
    ]
    assert (
        collect_sorted_tuples(groups.lower_median(rows, ["key"], "amount")) == expected
    )


def test_lag_crosses_block_boundaries_and_preserves_nulls(rows):
    block = F.floor(F.col("id") / 7)
    lagged_df = groups.with_lag(rows, "previous", "note", ["key"], block, ["id"])
    expected_lag = F.lag("note").over(Window.partitionBy("key").orderBy("id"))
    assert collect_sorted_tuples(lagged_df, "id", "previous") == collect_sorted_tuples(
        rows, "id", expected_lag
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, how):
    counts_df = rows.groupBy("key").count().filter("count > 1")
    salted_df = groups.salted_join(rows, counts_df, ["key"], ["id"], how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        rows.join(counts_df, "key", how)
    )


def test_as_of_join_handles_boundary_dates_and_empty_series(spark):
    series = local_frame(
        spark, [(day("2020-12-31"),), (day("2023-01-02"),)], "since date"
    )
    dates = ["0001-01-01", "2020-12-31", "2023-01-01", "2023-01-02", "9999-12-31"]
    events = local_frame(spark, [(day(date),) for date in dates], "at date")
    joined = collect_sorted_tuples(as_of_join(events, "at", series, "since"))
    assert [since and since.year for _, since in joined] == [
        None,
        2020,
        2020,
        2023,
        2023,
    ]
    assert as_of_join(events, "at", series.limit(0), "since").count() == len(dates)


def test_weekdays_between_any_two_dates(spark):
    dates = [day("2000-12-20") + dt.timedelta(n) for n in range(25)]
    date_ranges = [(a, b) for a in dates for b in dates if a <= b]
    actual_df = local_frame(spark, date_ranges, "a date, b date").withColumn(
        "weekdays", weekdays_between(F.col("a"), F.col("b"))
    )
    assert collect_sorted_tuples(actual_df) == [
        (a, b, sum(a < date <= b and date.weekday() < 5 for date in dates))
        for a, b in date_ranges
    ]
