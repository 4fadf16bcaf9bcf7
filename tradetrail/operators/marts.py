"""The two data marts, built from clean rows: deduplicated and within the plausibility limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions import trades
from tradetrail.schemas import GRAIN_KEY, ISSUER_DAY_KEY, LINE_KEY, OWNER_ISSUER_KEY

FLOW_MEASURES = [
    "buy_value",
    "sell_value",
    "net_flow",
    "distinct_buyers",
    "distinct_sellers",
]


def aggregate_flows(
    clean: DataFrame, group: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Aggregate priced open-market trades into `FLOW_MEASURES` and each label's minimum, per group.

    Pre-aggregating by owner counts distinct buyers and sellers without the 3x row expansion that
    two distinct aggregates would cause. It also distributes a skewed group by owner.
    """
    label_aggs = [F.min(name).alias(name) for name in labels]
    per_owner = (
        clean.filter(trades.is_priced_trade())
        .groupBy(*group, "owner_cik")
        .agg(
            *label_aggs,
            trades.value_bought().alias("bought"),
            trades.value_sold().alias("sold"),
            F.bool_or(trades.is_buy()).alias("is_buyer"),
            F.bool_or(trades.is_sale()).alias("is_seller"),
        )
    )
    return per_owner.groupBy(*group).agg(
        *label_aggs,
        F.sum("bought").alias("buy_value"),
        F.sum("sold").alias("sell_value"),
        trades.net_value(F.sum("bought"), F.sum("sold")).alias("net_flow"),
        F.count_if("is_buyer").alias("distinct_buyers"),
        F.count_if("is_seller").alias("distinct_sellers"),
    )


def insider_flows(clean: DataFrame) -> DataFrame:
    """Return open-market buying, selling and net flow per issuer and trading day."""
    labels = ["issuer_name", "issuer_symbol"]
    totals = aggregate_flows(clean, ISSUER_DAY_KEY, labels)
    return totals.select("issuer_cik", *labels, "transaction_date", *FLOW_MEASURES)


def to_trade_flows(clean: DataFrame) -> DataFrame:
    """Project each priced trade to the `insider_flows` schema, without the owner counts.

    Reports that only sum the mart's values get the same result from these with two fewer shuffles.
    """
    value = trades.gross_value()
    return clean.filter(trades.is_priced_trade()).select(
        *ISSUER_DAY_KEY,
        "issuer_name",
        "issuer_symbol",
        F.when(trades.is_buy(), value).alias("buy_value"),
        F.when(trades.is_sale(), value).alias("sell_value"),
        F.zeroifnull(trades.signed_value()).alias("net_flow"),
    )


def get_first_purchases(clean: DataFrame) -> DataFrame:
    """Return all buys, priced or not, on each owner-issuer pair's earliest buy date in the lake.

    Before the shuffle, each task keeps only the rows on its local earliest date for each pair.
    """
    window = Window.partitionBy(*OWNER_ISSUER_KEY).orderBy("transaction_date")
    ranked = clean.filter(trades.is_buy()).withColumn("_rank", F.rank().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def first_buys(clean: DataFrame) -> DataFrame:
    """Return each owner-issuer pair's first buy date, with that day's purchase count and value."""
    return (
        get_first_purchases(clean)
        .groupBy(*OWNER_ISSUER_KEY, F.col("transaction_date").alias("first_buy_date"))
        .agg(
            F.count("*").alias("purchases"),
            trades.value_bought().alias("amount_bought"),
        )
    )


def owner_transactions(clean: DataFrame) -> DataFrame:
    """Return every clean transaction with a readable owner role, its values and a first-buy flag.

    The flag is joined back on the grain key. Deduplicated rows are unique on that key and already
    partitioned by it, so the wide rows aren't reshuffled and no owner-issuer pair can cause skew.
    Grouping proves the flagged keys are distinct, so Spark drops the join when the flag is unused.
    """
    flagged = (
        get_first_purchases(clean)
        .groupBy(*GRAIN_KEY)
        .agg(F.lit(True).alias("is_first_buy"))
    )
    return clean.join(flagged, GRAIN_KEY, "left").select(
        *LINE_KEY,
        "issuer_cik",
        "issuer_name",
        "issuer_symbol",
        "owner_cik",
        "owner_name",
        trades.owner_role().alias("owner_role"),
        "transaction_date",
        "transaction_code",
        "acquired_disposed",
        "security_title",
        "shares",
        "price_per_share",
        trades.gross_value().alias("gross_value"),
        trades.signed_value().alias("signed_value"),
        F.col("is_first_buy").isNotNull().alias("is_first_buy"),
        "shares_owned_after",
        "is_amendment",
    )
