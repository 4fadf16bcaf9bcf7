"""Pack sequences into batches, minimising padding for a given number of length buckets.

Each sequence is padded to its bucket's length. Dynamic programming over the length histogram finds
the optimal bucket boundaries, and each bucket is then split into batches that fit a token budget.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradetrail.frames import local_frame
from tradetrail.llm.arrays import lengths_to_offsets
from tradetrail.storage.scratch import materialize

# Target size of a lane (a salted partition of a bucket), so no task sorts a whole large bucket.
LANE_SEQUENCES = 2048


@dataclass(frozen=True)
class BatchShape:
    """Limits on sequence length, number of buckets and tokens per batch (including padding)."""

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "there must be a bucket, and the longest sequence must fit a batch"
            )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` bucket lengths, in ascending order, that minimise total padding.

    The optimum for the `j` shortest lengths appends a bucket to an optimum with one bucket fewer.
    The split point is non-decreasing in `j`, so each pass uses divide-and-conquer optimisation.
    """
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = cum_counts * np.array([0, *lengths])
    splits_by_pass = []
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost, cost, splits = cost, cost.copy(), np.zeros(len(cost), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                j = (low + high) // 2
                candidates = slice(min_split, min(max_split, j - 1) + 1)
                totals = (
                    prev_cost[candidates]
                    + (cum_counts[j] - cum_counts[candidates]) * lengths[j - 1]
                )
                cost[j], splits[j] = totals.min(), min_split + totals.argmin()
                stack += [
                    (low, j - 1, min_split, splits[j]),
                    (j + 1, high, splits[j], max_split),
                ]
        splits_by_pass.append(splits)
    ends = [len(lengths)]
    for splits in reversed(splits_by_pass):
        ends.append(splits[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def plan_batches(
    docs: DataFrame, n_tokens: Column, shape: BatchShape = BatchShape()
) -> DataFrame:
    """Return one row per sequence with its assigned `batch_id` and `slot`.

    A sequence covers `n_tokens` tokens of `doc_id` from `token_start`, plus `padding` up to its
    `bucket_length`. Long documents are split rather than truncated. Only a bucket's last batch can
    be partial. The order within a bucket is pseudo-random but deterministic.

    A document with a zero or null token count gets one row with no bucket or batch. Every row is
    packed, even if its id is null or duplicated. Other columns are dropped.
    """
    lengths_df = docs.select(
        "doc_id", F.greatest(n_tokens.cast("long"), F.lit(0)).alias("length")
    )
    return _assign_batches(
        _split_into_sequences(lengths_df, shape).drop("length"), shape
    )


def pack_tokens(
    docs: DataFrame, token_ids: Column, shape: BatchShape = BatchShape()
) -> DataFrame:
    """Like `plan_batches`, but also include each sequence's `token_ids`."""
    tokens_df = docs.select("doc_id", token_ids.alias("token_ids"))
    length = F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    sequences_df = _split_into_sequences(
        tokens_df.withColumn("length", length), shape
    ).drop("length")
    sequence_tokens = F.expr("slice(token_ids, int(token_start) + 1, int(n_tokens))")
    return _assign_batches(sequences_df.withColumn("token_ids", sequence_tokens), shape)


def build_padded_batches(packed_df: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate `pack_tokens` output to one row per batch, with `input_ids` and unpadded `lengths`."""
    padded_ids = F.concat(
        "token_ids", F.array_repeat(F.lit(pad_id), F.col("padding").cast("int"))
    )
    rows = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
    )
    return (
        packed_df.filter("batch_id IS NOT NULL")
        .groupBy("batch_id", "bucket_length")
        .agg(
            rows["doc_id"].alias("doc_ids"),
            rows["n_tokens"].alias("lengths"),
            rows["ids"].alias("input_ids"),
        )
    )


def _split_into_sequences(docs: DataFrame, shape: BatchShape) -> DataFrame:
    length = F.col("length")
    max_length = F.lit(shape.max_length).cast("long")
    starts = F.sequence(
        F.lit(0).cast("long"), F.greatest(length - 1, F.lit(0)), max_length
    )
    exploded_df = docs.withColumn("token_start", F.explode_outer(starts))
    return exploded_df.withColumn(
        "n_tokens", F.least(length - F.col("token_start"), max_length)
    )


def _layout(
    spark: SparkSession, histogram: Mapping[int, int], shape: BatchShape
) -> DataFrame:
    """Map each sequence length to its bucket's length, first batch id, batch size and lane count."""
    boundaries = find_optimal_boundaries(histogram, shape.buckets)
    lengths_by_bucket = [[] for _ in boundaries]
    for length in histogram:
        lengths_by_bucket[bisect_left(boundaries, length)].append(length)
    rows, first_batch = [], 0
    for boundary, lengths in zip(boundaries, lengths_by_bucket):
        n_sequences, capacity = (
            sum(map(histogram.get, lengths)),
            shape.token_budget // boundary,
        )
        n_lanes = math.ceil(n_sequences / LANE_SEQUENCES)
        rows += [
            (length, boundary, first_batch, capacity, n_lanes) for length in lengths
        ]
        first_batch += math.ceil(n_sequences / capacity)
    schema = (
        "n_tokens long, bucket_length long, first_batch long, capacity long, lanes long"
    )
    return local_frame(spark, rows, schema)


def _assign_batches(sequences_df: DataFrame, shape: BatchShape) -> DataFrame:
    """Assign batch ids and slots. The histogram and layout never exceed `max_length` rows."""
    sequences_df = materialize(sequences_df)
    histogram = dict(
        sequences_df.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    layout_df = F.broadcast(_layout(sequences_df.sparkSession, histogram, shape))
    sequence_hash = F.xxhash64("doc_id", "token_start", "n_tokens")
    lane_keys = ["bucket_length", "lane"]
    salted_df = sequences_df.join(layout_df, "n_tokens").withColumn(
        "lane", F.pmod(sequence_hash, F.col("lanes"))
    )

    running_count = F.sum("count").over(
        Window.partitionBy("bucket_length").orderBy("lane")
    )
    lane_offset = (running_count - F.col("count")).alias("ahead")
    lane_offsets_df = (
        salted_df.groupBy(*lane_keys).count().select(*lane_keys, lane_offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*lane_keys).orderBy(sequence_hash, *sequences_df.columns)
    )
    numbered_df = salted_df.withColumn("in_lane", row_number - 1).join(
        lane_offsets_df, lane_keys
    )
    batched_df = numbered_df.selectExpr(
        *sequences_df.columns,
        "bucket_length",
        "bucket_length - n_tokens AS padding",
        "first_batch + (ahead + in_lane) DIV capacity AS batch_id",
        "(ahead + in_lane) % capacity AS slot",
    )
    return batched_df.unionByName(
        sequences_df.filter("n_tokens = 0"), allowMissingColumns=True
    )
