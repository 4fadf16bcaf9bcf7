"""Skew-safe per-group operations that stay distributed when one group dominates the table.

A regular window sends a whole group to one task. These operators either reduce the group before
the shuffle, or split it into buckets and exchange only one small row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default number of salts per key in `salted_join`. Adaptive execution may split keys further.
SALTS = 16

# Maximum group size to process in a single window partition.
WINDOW_ROWS = 250_000


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies limits of up to 1000 before the shuffle (a partial WindowGroupLimit), so each
    task shuffles at most `limit` rows per group, regardless of how many it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def latest_per_group(
    rows: DataFrame, group: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group according to the `recency` columns."""
    return top_per_group(
        rows, group, [F.desc(name) for name in recency], 1, "_rank"
    ).drop("_rank")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """Join a large table to a per-key aggregate, salting the join key with a hash of `salt_cols`.

    Adaptive execution can't split a skewed key when the other side comes directly from an
    aggregation on that key. Salting splits the key and gives that side its own shuffle, which
    adaptive execution can then split further or convert to a broadcast. `lookup` is replicated once
    per salt, so keep `salts` low when it is nearly as large as `rows`.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def magnitude_bucket(amount: Column) -> Column:
    """Map an amount to an order-preserving, log-scale bucket about 2% wide."""
    return F.floor(F.signum(amount) * F.log1p(F.abs(amount)) * 50)


def compute_rank_offsets(
    rows: DataFrame,
    group: Sequence[str],
    bucket: str,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute each distinct sort key's offset in its group, ascending by `bucket`, then `within`.

    Returns one row per group and key, with `ties` (rows with that key), `rows_before` (rows that
    sort strictly earlier) and `group_rows` (group size). `bucket` must have low cardinality, like a
    date or a `magnitude_bucket`. Windows process only counts: one per key in a bucket, or one per
    bucket in a group. If `weight` is given, that column is summed instead of counting rows.
    """

    def sum_preceding(
        column: str, partition: Sequence[str], order: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition).orderBy(*order)
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    # Apply the join's implied null filter so both uses of `counts` share a plan and it runs once.
    for name in [*group, bucket, *within]:
        rows = rows.filter(F.col(name).isNotNull())
    row_count = F.sum(weight) if weight else F.count("*")
    counts = rows.groupBy(*group, bucket, *within).agg(row_count.alias("ties"))
    buckets = (
        counts.groupBy(*group, bucket).agg(F.sum("ties").alias("ties"))
        if within
        else counts
    )
    buckets = buckets.withColumns(
        {
            "rows_before": sum_preceding("ties", group, [bucket]),
            "group_rows": F.sum("ties").over(Window.partitionBy(*group)),
        }
    )
    if not within:
        return buckets
    offset_in_bucket = sum_preceding("ties", [*group, bucket], within)
    joined = counts.join(buckets.drop("ties"), [*group, bucket])
    return joined.withColumn("rows_before", F.col("rows_before") + offset_in_bucket)


def with_rank(
    rows: DataFrame, name: str, group: Sequence[str], bucket: Column, *within: Column
) -> DataFrame:
    """Add `rank()` over the group, ascending by `bucket`, then `within`.

    Sort keys must not be null. `rows` is read twice and joined on them, so keys that are
    floating-point sums must be materialized first.
    """
    keys = {f"_key{index}": key for index, key in enumerate([bucket, *within])}
    keyed = rows.withColumns(keys)
    bucket_key, *within_keys = keys
    ranks = compute_rank_offsets(keyed, group, bucket_key, within_keys).select(
        *group, *keys, (F.col("rows_before") + 1).alias(name)
    )
    return keyed.join(ranks, [*group, *keys]).select(*rows.columns, name)


def with_colocated_rank(
    rows: DataFrame, name: str, group: str, bucket: Column, *within: Column
) -> DataFrame:
    """Like `with_rank`, but for many small groups: each is shuffled once, to a single task.

    Groups larger than `WINDOW_ROWS` stay distributed. Only their keys are collected to the driver,
    which is at most one key per `WINDOW_ROWS` rows.
    """
    for key in [F.col(group), bucket, *within]:
        rows = rows.filter(key.isNotNull())
    skewed_groups = (
        rows.groupBy(group).count().filter(F.col("count") > WINDOW_ROWS).collect()
    )
    is_skewed = F.col(group).isin([key for key, _ in skewed_groups])
    rank = F.rank().over(Window.partitionBy(group).orderBy(bucket, *within))
    ranked = rows.filter(~is_skewed).withColumn(name, rank.cast("bigint"))
    if not skewed_groups:
        return ranked
    return ranked.union(
        with_rank(rows.filter(is_skewed), name, [group], bucket, *within)
    )


def lower_median(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return each group's exact lower `median` of a non-null column, along with `group_rows`."""
    offsets = compute_rank_offsets(
        rows.withColumn("_block", magnitude_bucket(F.col(value))),
        group,
        "_block",
        [value],
    )
    median_rank = F.floor((F.col("group_rows") + 1) / 2)
    is_median = median_rank.between(
        F.col("rows_before") + 1, F.col("rows_before") + F.col("ties")
    )
    return offsets.filter(is_median).select(
        *group, F.col(value).alias("median"), "group_rows"
    )


def with_lag(
    rows: DataFrame,
    name: str,
    value: str,
    group: Sequence[str],
    bucket: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add `lag(value)` over the group. `bucket` must split `order` into contiguous ranges.

    The lag is first computed within each bucket. Only a bucket's first and last rows enter the
    group-wide window, where each first row takes its lag from the previous bucket's last row.
    """
    bucket_window = Window.partitionBy(*group, "_block").orderBy(*order)
    df = rows.withColumn("_block", bucket).withColumns(
        {
            name: F.lag(value).over(bucket_window),
            "_is_first": F.lag(F.lit(False), default=True).over(bucket_window),
            "_is_last": F.lead(F.lit(False), default=True).over(bucket_window),
        }
    )
    cross_bucket_lag = F.lag(value).over(Window.partitionBy(*group).orderBy(*order))
    boundary = df.filter("_is_first OR _is_last").withColumn(name, cross_bucket_lag)
    return (
        df.filter("NOT _is_first")
        .union(boundary.filter("_is_first"))
        .select(*rows.columns, name)
    )
