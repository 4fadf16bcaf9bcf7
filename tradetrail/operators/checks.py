"""Data quality checks. Each returns the violating rows, so an empty result means it passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions import trades
from tradetrail.schemas import GRAIN_KEY, LINE_KEY, OWNER_ISSUER_KEY

# Accepted values of acquired_disposed.
SIDES = ("A", "D")


class DataTestFailure(RuntimeError):
    """Raised when a mandatory data quality check fails."""


def assert_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise `DataTestFailure` with an example row if there are any violations."""
    if example := violations.first():
        raise DataTestFailure(f"{rule}; broken by {example.asDict()}")


def _explode_violations(
    rows: DataFrame, rules: Mapping[str, Column], rule_col: str
) -> DataFrame:
    violated_rules = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return rows.withColumn(rule_col, F.explode(violated_rules)).filter(
        F.col(rule_col).isNotNull()
    )


def repeated_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values of `columns` with their row counts."""
    counts = rows.groupBy(*columns).agg(F.count("*").alias("row_count"))
    return counts.filter(F.col("row_count") > 1)


def unaccepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null values of `column` not in `accepted`, with their row counts."""
    invalid_rows = rows.filter(~F.col(column).isin(*accepted))
    return invalid_rows.groupBy(column).agg(F.count("*").alias("row_count"))


def find_column_violations(lake: DataFrame) -> DataFrame:
    """Return column rule violations in the raw lake, including missing values stored as 0 or ''."""
    is_amount_missing = F.col("shares").isNull() | F.col("price_per_share").isNull()
    rules = {
        "bad_side": ~F.col("acquired_disposed").isin(*SIDES),
        "no_issuer": F.col("issuer_cik") == 0,
        "no_owner": F.col("owner_cik") == 0,
        "no_code": F.col("transaction_code") == "",
        "no_amount": trades.is_open_market() & is_amount_missing,
        "future_date": F.col("transaction_date") > F.col("filed_date"),
    }
    violations = _explode_violations(lake, rules, "rule_name")
    return violations.groupBy(*LINE_KEY, "rule_name").agg(F.count("*").alias("copies"))


def find_duplicate_transactions(rows: DataFrame) -> DataFrame:
    """Return duplicate transactions with their cause: `copies`, `amended` or `refiled`."""
    counts = rows.groupBy(*GRAIN_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("accession_number").alias("filings"),
        F.bool_or("is_amendment").alias("is_amended"),
    )
    cause = (
        F.when(F.col("filings") == 1, "copies")
        .when(F.col("is_amended"), "amended")
        .otherwise("refiled")
    )
    return counts.filter(F.col("row_count") > 1).select(
        *GRAIN_KEY, "row_count", "filings", cause.alias("cause")
    )


def find_limit_violations(rows: DataFrame) -> DataFrame:
    """Return transactions that exceed a plausibility limit, with one flag column per limit."""
    return rows.filter(trades.is_implausible()).select(
        *LINE_KEY,
        "issuer_cik",
        "owner_cik",
        "transaction_code",
        "shares",
        "price_per_share",
        trades.gross_value().alias("gross_value"),
        *(flag.alias(name) for name, flag in trades.plausibility_flags().items()),
    )


def first_buy_violations(rows: DataFrame) -> DataFrame:
    """Return owner-issuer pairs where `is_first_buy` doesn't flag exactly the earliest day's buys.

    The check uses a single aggregation and is independent of the code that sets the flags.
    """
    date = F.col("transaction_date")
    is_flagged = F.col("is_first_buy")
    is_buy = trades.is_buy()
    pairs = (
        rows.filter(is_buy | is_flagged)
        .groupBy(*OWNER_ISSUER_KEY)
        .agg(
            F.min(F.when(is_buy, date)).alias("first_buy"),
            F.min(F.when(is_buy & ~is_flagged, date)).alias("first_unflagged_buy"),
            F.max(F.when(is_buy & is_flagged, date)).alias("last_flagged_buy"),
            F.bool_or(is_flagged & ~is_buy.eqNullSafe(True)).alias("flags_other_code"),
        )
    )
    rules = {
        "bad_p_flagging": ~F.col("last_flagged_buy").eqNullSafe(F.col("first_buy")),
        "non_p_flagged": F.col("flags_other_code"),
        "earliest_p_not_flagged": F.col("first_unflagged_buy") == F.col("first_buy"),
    }
    return _explode_violations(pairs, rules, "violation").select(
        *OWNER_ISSUER_KEY, "violation"
    )


def validate_first_buys(transactions: DataFrame) -> None:
    """Raise `DataTestFailure` if the owner mart fails the first-buy check."""
    assert_no_violations(
        first_buy_violations(transactions), "exactly the earliest buys must be flagged"
    )
