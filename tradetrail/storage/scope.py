"""The keys affected by an update, with filters that let scans prune nearly all other rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.operators.groups import SALTS, salted_join
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.storage.sieve import BloomFilter

ISSUER = "issuer_cik"
ISSUER_BUCKETS = 16

# Up to this many issuers are pushed down as an IN list, which enables Parquet dictionary filtering.
# Larger sets fall back to a min/max range filter.
MAX_NAMED_ISSUERS = 200

# Smaller key sets need no Bloom filter, since Spark can broadcast the keys themselves.
MIN_SIEVED_KEYS = 10_000


def issuer_bucket() -> Column:
    return F.pmod(F.hash(F.col(ISSUER).cast("bigint")), ISSUER_BUCKETS)


@dataclass(frozen=True)
class KeyScope:
    """A set of non-null `keys`, with pruning metadata that is used only as an optimization.

    `computed` maps key columns that aren't stored in the rows to the expressions that derive them.
    """

    keys: DataFrame
    dates: Mapping[str, Sequence[dt.date]] = field(default_factory=dict)
    issuer_buckets: Sequence[int] | None = None
    issuer_test: Column | None = None
    sieve: BloomFilter | None = None
    computed: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def touched_by(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        scratch: ScratchSpace,
        **computed: Column,
    ) -> KeyScope:
        """Build a scope from the distinct keys in `rows`.

        Materializing the keys gives them their own shuffle, which is needed to split a skewed join.
        """
        keys = rows.withColumns(computed).select(*columns, *computed).distinct()
        return replace(cls.of(scratch.save(keys)), computed=computed)

    @classmethod
    def of(cls, saved_keys: DataFrame) -> KeyScope:
        """Build a scope by collecting statistics on materialized keys.

        The collected data is bounded by the date range, `ISSUER_BUCKETS` and `MAX_NAMED_ISSUERS`.
        """
        date_cols = [name for name, dtype in saved_keys.dtypes if dtype == "date"]
        aggs = [F.count("*"), *(F.collect_set(name) for name in date_cols)]

        def build_bloom_filter(count: int) -> BloomFilter | None:
            return BloomFilter.of(saved_keys) if count >= MIN_SIEVED_KEYS else None

        if ISSUER not in saved_keys.columns:
            count, *dates = saved_keys.agg(*aggs).first()
            return cls(
                saved_keys, dict(zip(date_cols, dates)), sieve=build_bloom_filter(count)
            )
        aggs += [F.collect_set(issuer_bucket()), F.min(ISSUER), F.max(ISSUER)]
        count, *dates, buckets, min_issuer, max_issuer, approx_issuer_count = (
            saved_keys.agg(*aggs, F.approx_count_distinct(ISSUER)).first()
        )
        predicate = F.col(ISSUER).between(min_issuer, max_issuer)
        if approx_issuer_count <= MAX_NAMED_ISSUERS:
            predicate = F.col(ISSUER).isin(
                saved_keys.agg(F.collect_set(ISSUER)).first()[0]
            )
        return cls(
            saved_keys,
            dict(zip(date_cols, dates)),
            buckets,
            predicate,
            build_bloom_filter(count),
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Apply the literal filters, which allow partition pruning and predicate pushdown."""
        for name, dates in self.dates.items():
            date_literals = ", ".join(f"DATE '{date}'" for date in sorted(dates))
            rows = rows.filter(f"`{name}` IN ({date_literals or 'NULL'})")
        return rows if self.issuer_test is None else rows.filter(self.issuer_test)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the rows in scope, without shuffling them."""
        if self.sieve is None:
            return self.near(rows)
        return self.sieve.passing(self.near(rows).withColumns(self.computed)).select(
            *rows.columns
        )

    def select(self, rows: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Return exactly the rows in scope. Only `candidates` are shuffled."""
        return self.confirmed(self.candidates(rows), row_key)

    def confirmed(self, rows: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Semi-join `rows` to the keys on all key columns.

        The join is salted on any remaining `row_key` columns. Single-column keys get more salts,
        since they have low cardinality and each may cover much of the table.
        """
        join_keys = self.keys.columns
        keyed_df = rows.withColumns(self.computed)
        if salt_cols := [name for name in row_key if name not in join_keys]:
            salts = SALTS if len(join_keys) == 1 else 2
            return salted_join(
                keyed_df, self.keys, join_keys, salt_cols, "left_semi", salts
            ).select(*rows.columns)
        return keyed_df.join(self.keys, join_keys, "left_semi").select(*rows.columns)
