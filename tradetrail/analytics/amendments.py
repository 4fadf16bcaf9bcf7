"""Amendment analytics: changed values, unmatched lines, and point-in-time net flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions import trades
from tradetrail.operators.groups import latest_per_group
from tradetrail.operators.staging import PRECEDENCE
from tradetrail.schemas import GRAIN_KEY, ISSUER_DAY_KEY

REPORT_KEY = ["issuer_cik", "owner_cik", "period_of_report"]


def amendment_changes(lake_df: DataFrame) -> DataFrame:
    """Compare the latest original and the latest amendment of each amended transaction."""
    version = F.struct("filed_date", "accession_number", "shares", "price_per_share")
    is_amendment = F.col("is_amendment")
    old = F.col("old")
    new = F.col("new")

    def is_unchanged(field: str) -> Column:
        return old[field].eqNullSafe(new[field])

    return (
        lake_df.groupBy(*GRAIN_KEY)
        .agg(
            F.max(F.when(~is_amendment, version)).alias("old"),
            F.max(F.when(is_amendment, version)).alias("new"),
        )
        .filter(old.isNotNull() & new.isNotNull())
        .select(
            *GRAIN_KEY,
            old["accession_number"].alias("original_accession"),
            new["accession_number"].alias("amendment_accession"),
            F.datediff(new["filed_date"], old["filed_date"]).alias("delay_days"),
            old["shares"].alias("old_shares"),
            new["shares"].alias("new_shares"),
            old["price_per_share"].alias("old_price"),
            new["price_per_share"].alias("new_price"),
            (~(is_unchanged("shares") & is_unchanged("price_per_share"))).alias(
                "amounts_changed"
            ),
        )
    )


def unmatched_amendments(lake_df: DataFrame) -> DataFrame:
    """Return amended reports that have unmatched original or amendment lines.

    Versions are matched line by line, so an amendment that corrects a date or a code does not
    supersede the original, and the trade is double-counted.
    """
    has_original = F.col("has_original")
    has_amendment = F.col("has_amendment")
    reports_df = (
        lake_df.groupBy(*GRAIN_KEY)
        .agg(
            F.bool_or(~F.col("is_amendment")).alias("has_original"),
            F.bool_or("is_amendment").alias("has_amendment"),
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.count_if(has_original & has_amendment).alias("matched_lines"),
            F.count_if(~has_amendment).alias("original_only_lines"),
            F.count_if(~has_original).alias("amendment_only_lines"),
        )
    )
    has_matched = F.col("matched_lines") > 0
    has_original_only = F.col("original_only_lines") > 0
    has_amendment_only = F.col("amendment_only_lines") > 0
    finding = (
        F.when(~has_matched & ~has_original_only, "no_original")
        .when(has_original_only & has_amendment_only, "possible_double_count")
        .when(has_original_only, "leftover_originals")
        .otherwise("added_lines")
    )
    return reports_df.filter(
        has_amendment_only | (has_matched & has_original_only)
    ).withColumn("finding", finding)


def flows_as_known(lake_df: DataFrame) -> DataFrame:
    """Return every version of each issuer's daily net flow, with its filed-date validity range.

    A transaction's contribution changes only when a new version supersedes it. These deltas are
    aggregated per filed date and summed cumulatively, which avoids deduplicating the lake once per
    date. Amounts are cast to decimal so that a reversed contribution cancels exactly.
    """
    versions_df = latest_per_group(
        lake_df.filter(trades.is_open_market()), [*GRAIN_KEY, "filed_date"], PRECEDENCE
    )
    version_window = Window.partitionBy(*GRAIN_KEY).orderBy("filed_date")
    is_valid_trade = trades.is_priced_trade() & ~trades.is_implausible()
    amount = F.zeroifnull(F.when(is_valid_trade, trades.signed_value()))
    contribution = F.struct(
        amount.cast("decimal(36,12)").alias("flow"),
        is_valid_trade.cast("int").alias("trades"),
    )
    supersedes_previous = F.col("is_amendment") | ~F.bool_or("is_amendment").over(
        version_window
    )
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    contributions_df = versions_df.withColumn(
        "new", F.when(supersedes_previous, contribution)
    ).withColumn("old", F.last("new", ignorenulls=True).over(preceding_window))
    deltas_df = contributions_df.groupBy(
        *ISSUER_DAY_KEY, F.col("filed_date").alias("known_from")
    ).agg(
        *(
            F.sum(F.col("new")[field] - F.zeroifnull(F.col("old")[field])).alias(field)
            for field in ("flow", "trades")
        )
    )
    issuer_day_window = Window.partitionBy(*ISSUER_DAY_KEY).orderBy("known_from")
    return deltas_df.select(
        *ISSUER_DAY_KEY,
        "known_from",
        F.lead("known_from").over(issuer_day_window).alias("known_until"),
        F.sum("flow").over(issuer_day_window).cast("double").alias("net_flow"),
        F.sum("trades").over(issuer_day_window).alias("trade_count"),
    )
