"""Validate and value the post-transaction holdings reported by insiders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.text import null_to_empty
from tradetrail.functions.trades import is_positive_price_trade
from tradetrail.operators.groups import latest_per_group, salted_join, with_lag
from tradetrail.schemas import LINE_KEY, OWNER_ISSUER_KEY

ACCOUNT_KEY = [*OWNER_ISSUER_KEY, "security_title", "ownership_form"]
CHRONOLOGICAL_ORDER = [
    "transaction_date",
    "filed_date",
    "accession_number",
    "transaction_seq",
]

# Allowed discrepancy in shares, since filers round fractional shares.
ROUNDING_TOLERANCE = 0.5


def holdings_breaks(clean_df: DataFrame) -> DataFrame:
    """Return rows that don't reconcile with the prior holding, implying a missing or bad filing."""
    date_col = F.col("transaction_date")
    lagged_df = with_lag(
        clean_df,
        "held_before",
        "shares_owned_after",
        ACCOUNT_KEY,
        date_col,
        CHRONOLOGICAL_ORDER,
    )
    side = F.col("acquired_disposed")
    shares = F.col("shares")
    expected = F.col("held_before") + F.when(side == "A", shares).when(
        side == "D", -shares
    )
    return lagged_df.filter(
        F.abs(F.col("shares_owned_after") - expected) > ROUNDING_TOLERANCE
    ).select(
        *LINE_KEY,
        *OWNER_ISSUER_KEY,
        "transaction_date",
        "shares_owned_after",
        expected.alias("expected_after"),
    )


def latest_holdings(clean_df: DataFrame) -> DataFrame:
    """Return each account's latest holding, valued at the issuer's latest open-market price."""
    reported_df = clean_df.filter(F.col("shares_owned_after").isNotNull())
    reported_df = reported_df.withColumn(
        "ownership_form", null_to_empty(F.col("ownership_form"))
    )
    holdings_df = latest_per_group(
        reported_df, ACCOUNT_KEY, CHRONOLOGICAL_ORDER
    ).select(
        *ACCOUNT_KEY,
        F.col("shares_owned_after").alias("shares_held"),
        F.col("transaction_date").alias("as_of_date"),
    )
    prices_df = latest_per_group(
        clean_df.filter(is_positive_price_trade()), ["issuer_cik"], CHRONOLOGICAL_ORDER
    ).select("issuer_cik", F.col("price_per_share").alias("last_price"))
    holding_value = F.col("shares_held") * F.col("last_price")
    return salted_join(
        holdings_df, prices_df, ["issuer_cik"], ACCOUNT_KEY, "left"
    ).select(*holdings_df.columns, "last_price", holding_value.alias("holding_value"))
