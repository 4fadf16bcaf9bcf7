"""Incremental updates for the deduplicated staging table and the marts.

An amendment can arrive years late and restate any past day, so updates are scoped by affected
keys, never by date range. The keys' dates and issuers are pushed down to scans as literal filters.
Each update is a single, idempotent commit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.text import null_to_empty
from tradetrail.functions.trades import is_buy, is_open_market
from tradetrail.operators import marts
from tradetrail.operators.staging import (
    PRECEDENCE,
    clean_transactions,
    staged_transactions,
)
from tradetrail.schemas import GRAIN_KEY, ISSUER_DAY_KEY, OWNER_ISSUER_KEY
from tradetrail.storage.folders import Record
from tradetrail.storage.keyed import KeyedTable
from tradetrail.storage.scope import KeyScope
from tradetrail.storage.scratch import ScratchSpace

# A buy or sell total must change by more than this many dollars to count as restated.
AMOUNT_TOLERANCE = 0.005


def merge_staged(staged: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert raw rows into the staging table without reading the lake.

    The batch's keys are scanned in separate passes. Its rows are then joined to the stored rows
    using the deduplication shuffle. Only new or higher-precedence rows are upserted, with
    `merged_in` set to `batch_id`.
    """
    incoming_df = staged_transactions(batch_df).withColumn("merged_in", F.lit(batch_id))
    if not staged.exists():
        staged.replace(incoming_df)
        return
    affected_keys = KeyScope.of(batch_df.select(*staged.key))
    precedence = F.struct(*PRECEDENCE)
    stored_df = (
        staged.version()
        .candidates(affected_keys)
        .select(*staged.key, precedence.alias("stored"))
    )
    should_upsert = F.col("stored").isNull() | (precedence > F.col("stored"))
    upserts_df = incoming_df.join(stored_df, staged.key, "left").filter(should_upsert)
    staged.upsert(upserts_df.select(*incoming_df.columns))


def _refresh_affected_keys(
    mart: KeyedTable,
    build_mart: Callable,
    lake: DataFrame,
    affected_keys: KeyScope,
    note: Record | None,
) -> tuple[DataFrame, DataFrame]:
    """Recompute the affected keys and return their rows before and after the refresh.

    The keys consist of grain columns, which are identical across all versions of a transaction.
    """
    before_df = mart.matching(affected_keys)
    mart.sync(
        build_mart(clean_transactions(affected_keys.select(lake, GRAIN_KEY))),
        affected_keys,
        note,
    )
    return before_df, mart.matching(affected_keys)


def refresh_flows(
    flows: KeyedTable, lake: DataFrame, changed: DataFrame, note: Record | None = None
) -> DataFrame:
    """Recompute the issuer days affected by the `changed` rows from the current `lake`.

    Returns each changed day as an `insert`, `update` or `delete`, with its old and new net flow.
    """
    affected_keys = KeyScope.touched_by(
        changed.filter(is_open_market()), ISSUER_DAY_KEY, ScratchSpace(flows.spark)
    )
    return diff_flows(
        *_refresh_affected_keys(flows, marts.insider_flows, lake, affected_keys, note)
    )


def diff_flows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    measures = F.struct(*marts.FLOW_MEASURES)
    old, new = F.col("old"), F.col("new")
    is_restated = F.lit(False)
    for count_col, amount_col in (
        ("distinct_buyers", "buy_value"),
        ("distinct_sellers", "sell_value"),
    ):
        amount_diff = F.abs(
            F.zeroifnull(new[amount_col]) - F.zeroifnull(old[amount_col])
        )
        is_restated |= (old[count_col] != new[count_col]) | (
            amount_diff > AMOUNT_TOLERANCE
        )
    change_kind = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(is_restated, "update")
    )
    return (
        before_df.select(*ISSUER_DAY_KEY, measures.alias("old"))
        .join(
            after_df.select(*ISSUER_DAY_KEY, measures.alias("new")),
            ISSUER_DAY_KEY,
            "full",
        )
        .filter(change_kind.isNotNull())
        .select(
            *ISSUER_DAY_KEY,
            change_kind.alias("change_kind"),
            old["net_flow"].alias("old_net_flow"),
            new["net_flow"].alias("new_net_flow"),
        )
    )


def refresh_owner_mart(
    mart: KeyedTable, lake: DataFrame, changed: DataFrame, note: Record | None = None
) -> DataFrame:
    """Recompute the owner-issuer pairs affected by the `changed` rows from the current `lake`.

    A buy can change the first-buy flag on any of its pair's buys. Any other row only affects
    versions with the same trade date, so the rest of the pair's history is not recomputed.

    Returns the pairs whose first buy is `new`, `gone`, `earlier` or `later`.
    """
    refresh_scope = F.when(is_buy(), "buys").otherwise(
        null_to_empty(F.col("transaction_date").cast("string"))
    )
    affected_keys = KeyScope.touched_by(
        changed, OWNER_ISSUER_KEY, ScratchSpace(mart.spark), reach=refresh_scope
    )
    with ScratchSpace(mart.spark) as scratch:

        def build_mart(clean_df: DataFrame) -> DataFrame:
            return marts.owner_transactions(scratch.save_bucketed(clean_df, GRAIN_KEY))

        return diff_first_buys(
            *_refresh_affected_keys(mart, build_mart, lake, affected_keys, note)
        )


def diff_first_buys(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = before_df.withColumn("is_new", F.lit(False)).union(
        after_df.withColumn("is_new", F.lit(True))
    )
    transaction_date = F.col("transaction_date")
    is_new = F.col("is_new")
    first_buys_df = (
        combined_df.filter("is_first_buy")
        .groupBy(*OWNER_ISSUER_KEY)
        .agg(
            F.min(F.when(~is_new, transaction_date)).alias("old_first_buy_date"),
            F.min(F.when(is_new, transaction_date)).alias("new_first_buy_date"),
            F.count_if(is_new).alias("flagged_rows"),
        )
    )
    old_date = F.col("old_first_buy_date")
    new_date = F.col("new_first_buy_date")
    change_kind = (
        F.when(old_date.isNull(), "new")
        .when(new_date.isNull(), "gone")
        .when(new_date < old_date, "earlier")
        .otherwise("later")
    )
    return first_buys_df.filter(~old_date.eqNullSafe(new_date)).select(
        *OWNER_ISSUER_KEY,
        change_kind.alias("change_kind"),
        old_date,
        new_date,
        "flagged_rows",
    )
