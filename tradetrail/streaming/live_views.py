"""Materialized views, updated incrementally as raw lake rows arrive in any order.

An amendment can precede its original or follow it by years, so no watermark could ever evict
state, and the state grows with the lake. It is therefore stored in a Parquet `facts` table instead
of in executor memory. Each micro-batch reads the facts of its affected groups once, merges in its
own rows, and updates both the facts and the result. Both writes are idempotent, so replaying a
batch after a restart is safe, and the result doesn't depend on batch boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradetrail.frames import run_concurrently
from tradetrail.functions.trades import BUY, SALE, is_implausible
from tradetrail.operators import marts
from tradetrail.operators.groups import latest_per_group
from tradetrail.operators.staging import PRECEDENCE
from tradetrail.reports.clusters import cluster_spells
from tradetrail.schemas import GRAIN_KEY, ISSUER_DAY_KEY, LINE_KEY, OWNER_ISSUER_KEY
from tradetrail.storage.keyed import KeyedTable
from tradetrail.storage.scope import KeyScope
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.storage.workspace import Workspace
from tradetrail.streaming.arrivals import build_checkpointed_writer

AMOUNT_COLUMNS = ("shares", "price_per_share")


@dataclass(frozen=True, kw_only=True)
class LiveView:
    """A materialized view with primary key `key`, derived from the facts by `compute`.

    The facts hold the current row per `fact_key`, after filtering to `codes` if any are given.
    `scope` lists the columns that define independently recomputable groups, and both tables are
    partitioned by one of them, `split_by`. If `withdraws_rows` is false, the view never deletes
    rows, so it is upserted without a diff against the stored result.
    """

    name: str
    key: Sequence[str]
    scope: Sequence[str]
    split_by: str
    compute: Callable[[DataFrame], DataFrame]
    fact_key: Sequence[str] = tuple(GRAIN_KEY)
    fact_values: Sequence[str] = AMOUNT_COLUMNS
    codes: Sequence[str] = ()
    withdraws_rows: bool = True

    def table(self, workspace: Workspace) -> KeyedTable:
        """Return the result table. `last_changes()` gives the last batch's upserts and deletes."""
        return workspace.table(f"live/{self.name}/result", self.key, self.split_by)

    def apply(self, workspace: Workspace, batch_df: DataFrame) -> None:
        """Update the view with a batch of raw lake rows."""
        if self.codes:
            batch_df = batch_df.filter(F.col("transaction_code").isin(*self.codes))
        batch_df = batch_df.select(
            *dict.fromkeys([*self.fact_key, *PRECEDENCE, *self.fact_values])
        )
        facts = workspace.table(f"live/{self.name}/facts", self.fact_key, self.split_by)
        with ScratchSpace(workspace.spark) as scratch:
            affected_keys = KeyScope.touched_by(batch_df, self.scope, scratch)
            combined_df = batch_df.withColumn("is_stored", F.lit(False))
            if facts.exists():
                combined_df = combined_df.union(
                    facts.matching(affected_keys).withColumn("is_stored", F.lit(True))
                )
            latest_df = scratch.save(
                latest_per_group(combined_df, self.fact_key, [*PRECEDENCE, "is_stored"])
            )
            run_concurrently(
                workspace.spark,
                lambda: facts.upsert(
                    latest_df.filter("NOT is_stored").drop("is_stored")
                ),
                lambda: self._store(
                    workspace, self.compute(latest_df.drop("is_stored")), affected_keys
                ),
            )

    def _store(
        self, workspace: Workspace, recomputed: DataFrame, affected_keys: KeyScope
    ) -> None:
        if self.withdraws_rows:
            self.table(workspace).sync(recomputed, affected_keys)
        else:
            self.table(workspace).upsert(recomputed)

    def start(
        self, workspace: Workspace, stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        writer = build_checkpointed_writer(stream, workspace, self.name, interval)
        return writer.foreachBatch(
            lambda batch_df, _: self.apply(workspace, batch_df)
        ).start()


def _filter_plausible(facts: DataFrame) -> DataFrame:
    return facts.filter(~is_implausible())


def _get_current_versions(filings: DataFrame) -> DataFrame:
    current_version = F.max(F.struct(*PRECEDENCE, *AMOUNT_COLUMNS)).alias("standing")
    return (
        filings.groupBy(*GRAIN_KEY)
        .agg(current_version, F.count("*").alias("filings_seen"))
        .select(*GRAIN_KEY, "standing.*", "filings_seen")
        .select(
            *GRAIN_KEY,
            "accession_number",
            "is_amendment",
            "filed_date",
            *AMOUNT_COLUMNS,
            "filings_seen",
        )
    )


def _aggregate_daily_volume(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("filed_date", "accession_number")
        .agg(
            F.count("*").alias("lines"), F.bool_or("is_amendment").alias("is_amendment")
        )
        .groupBy("filed_date")
        .agg(
            F.sum("lines").alias("transaction_count"),
            F.count("*").alias("filings"),
            F.count_if("is_amendment").alias("amended_filings"),
        )
    )


# The current version of each transaction, and the number of filings that reported it.
SUPERSESSION = LiveView(
    name="supersession",
    key=GRAIN_KEY,
    scope=GRAIN_KEY,
    split_by="transaction_date",
    compute=_get_current_versions,
    fact_key=[*GRAIN_KEY, "accession_number"],
    withdraws_rows=False,
)

# Filing and transaction counts per filed date, deduplicated across filers.
FILING_VOLUME = LiveView(
    name="filing_volume",
    key=["filed_date"],
    scope=["filed_date"],
    split_by="filed_date",
    compute=_aggregate_daily_volume,
    fact_key=LINE_KEY,
    fact_values=(),
    withdraws_rows=False,
)

# Daily flows per issuer. A day's row is deleted if amendments leave it with no valid trades.
INSIDER_FLOWS = LiveView(
    name="insider_flows",
    key=ISSUER_DAY_KEY,
    scope=ISSUER_DAY_KEY,
    split_by="transaction_date",
    compute=lambda facts: marts.aggregate_flows(
        _filter_plausible(facts), ISSUER_DAY_KEY
    ),
    codes=(BUY, SALE),
)

# Each insider's first purchase per issuer. Late filings can update or delete it.
FIRST_BUYS = LiveView(
    name="first_buys",
    key=OWNER_ISSUER_KEY,
    scope=OWNER_ISSUER_KEY,
    split_by="issuer_cik",
    compute=lambda facts: marts.first_buys(_filter_plausible(facts)),
    codes=(BUY,),
)

# One alert per cluster-buying period. Late rows can extend, merge or retract alerts.
CLUSTER_ALERTS = LiveView(
    name="cluster_alerts",
    key=["issuer_cik", "spell_start"],
    scope=["issuer_cik"],
    split_by="issuer_cik",
    compute=lambda facts: cluster_spells(_filter_plausible(facts)),
    codes=(BUY,),
)

VIEWS = {
    view.name: view
    for view in (SUPERSESSION, FILING_VOLUME, INSIDER_FLOWS, FIRST_BUYS, CLUSTER_ALERTS)
}
