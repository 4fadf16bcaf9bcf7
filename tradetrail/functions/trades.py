"""Column expressions for transactions: trade side, value, owner role and plausibility checks."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction codes of open-market trades. Grants, exercises and gifts carry no price signal.
BUY = "P"
SALE = "S"

# Plausibility thresholds, in dollars and shares. Filers put totals or foreign amounts in the price
# field; the few shares that really cost more than HIGH_PRICE trade in small lots.
HIGH_PRICE = 1e4
LARGE_LOT = 100
EXTREME_PRICE = 2e6
EXTREME_VALUE = 2e10


def is_buy() -> Column:
    return F.col("transaction_code") == BUY


def is_sale() -> Column:
    return F.col("transaction_code") == SALE


def is_open_market() -> Column:
    return F.col("transaction_code").isin(BUY, SALE)


def is_priced_trade() -> Column:
    """Match open-market trades with a non-null price, including 0."""
    return is_open_market() & F.col("price_per_share").isNotNull()


def is_positive_price_trade() -> Column:
    """Match open-market trades with a price above 0."""
    return is_open_market() & (F.col("price_per_share") > 0)


def gross_value() -> Column:
    """Return shares times price, or null if either is null."""
    return F.col("shares") * F.col("price_per_share")


def signed_value() -> Column:
    """Return the gross value for buys, its negation for sales, and null for any other code."""
    return F.when(is_buy(), gross_value()).when(is_sale(), -gross_value())


def value_bought() -> Column:
    """Sum the gross value of buys in a group. The result is null if no buy has a value."""
    return F.sum(F.when(is_buy(), gross_value()))


def value_sold() -> Column:
    """Sum the gross value of sales in a group. The result is null if no sale has a value."""
    return F.sum(F.when(is_sale(), gross_value()))


def net_value(bought: Column | str, sold: Column | str) -> Column:
    """Return `bought` minus `sold`, treating nulls as 0."""
    return F.coalesce(bought, F.lit(0.0)) - F.coalesce(sold, F.lit(0.0))


def plausibility_flags() -> dict[str, Column]:
    """Return a violation flag for each plausibility check. Null values are not violations."""
    price = F.col("price_per_share")
    checks = {
        "high_price_large_lot": (price > HIGH_PRICE) & (F.col("shares") >= LARGE_LOT),
        "extreme_price": price > EXTREME_PRICE,
        "extreme_value": gross_value() > EXTREME_VALUE,
    }
    return {
        name: F.coalesce(condition, F.lit(False)) for name, condition in checks.items()
    }


def is_implausible() -> Column:
    return reduce(or_, plausibility_flags().values())


def owner_role() -> Column:
    """Label the owner's role, in order of precedence: officer, director, 10% owner, other."""
    return (
        F.when(F.col("is_officer"), F.coalesce("officer_title", F.lit("Officer")))
        .when(F.col("is_director"), "Director")
        .when(F.col("is_ten_percent_owner"), "10% owner")
        .otherwise("Other")
    )


def issuer_labels() -> list[Column]:
    """Aggregate to one issuer name and symbol per group, using the minimum for determinism."""
    return [F.min(name).alias(name) for name in ("issuer_name", "issuer_symbol")]
