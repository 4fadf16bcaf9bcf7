"""Near-duplicate detection by SimHash, with covering locality-sensitive hashing (Pagh, 2016).

Each LSH table buckets fingerprints by the bits selected by one mask. For any set of up to `radius`
bits, at least one mask excludes them all. Unlike with sampled masks, there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import local_frame, union_all
from tradetrail.llm.arrays import (
    sliced_batch_udf,
    flatten_values,
    owners,
    union_find_roots,
)
from tradetrail.llm.columns import (
    id_order,
    row_hash,
    text_or_empty,
    unpack_row_struct,
    words,
)
from tradetrail.operators.graph import connected_components
from tradetrail.operators.groups import top_per_group
from tradetrail.storage.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2

# Buckets with more distinct fingerprints than this are split again on their remaining bits.
MAX_BUCKET_SIZE = 512

_ROW_KEY = ["id_order", "text_hash"]


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bits set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams with A-Z lowercased, and are not deduplicated. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts with no words get fingerprint 0.
    """
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    tokenized = docs.select(
        F.struct("*").alias("row"), words(lowercased).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            F.concat_ws(" ", F.slice("words", start, shingle_words))
        ),
    )
    fingerprint = sliced_batch_udf(_compute_simhash, "long")(
        F.when(F.size("words") > 0, hashes)
    )
    return unpack_row_struct(
        tokenized.withColumn("fingerprint", fingerprint), "fingerprint"
    )


def _compute_simhash(hash_lists: pa.Array) -> pa.Array:
    hashes, offsets = flatten_values(hash_lists)
    sizes = np.diff(offsets)
    non_empty = sizes > 0
    fingerprints = np.zeros(len(sizes), np.int64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets[:-1][non_empty])
        fingerprints[non_empty] |= (2 * bit_counts > sizes[non_empty]).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks extending `base_mask`, so one excludes any `radius` other bits.

    Each free bit is assigned a non-zero binary vector of length `radius + 1`. Each such vector also
    defines a mask: the bits whose vectors have an odd dot product with it. For any `radius` vectors
    there is a direction orthogonal to all of them, and its mask contains none of their bits.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        -(2**63) if bit == 63 else 2**bit
        for bit in range(64)
        if not base_mask >> bit & 1
    ]
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return sorted(
        {
            base_mask
            | sum(
                bit
                for bit, vector in bit_vectors
                if (vector & direction).bit_count() % 2
            )
            for direction in vectors
        }
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build `src`, `dst` edges that connect distinct fingerprints within Hamming distance `radius`.

    Each bucket emits a spanning forest rather than every matching pair, which gives the same
    connected components. A bucket too large for one task is split with covering masks over the
    bits on which its members can still differ, so no matches are lost.
    """
    if not 0 <= radius < max_bucket_size.bit_length():
        raise ValueError(
            "the radius must be from 0 to the binary logarithm of the bucket limit"
        )
    scratch = ScratchSpace(fingerprints.sparkSession)
    bucket_key = ["mask", "key"]
    forests = []
    masks = F.lit(build_covering_masks(radius)).cast("array<long>")
    lsh_entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    is_oversized = F.col("count") > max_bucket_size
    while True:
        lsh_entries = lsh_entries.withColumn("key", F.expr("fingerprint & mask"))
        collision_counts = lsh_entries.groupBy(*bucket_key).count().filter("count > 1")
        bucket_sizes, n_oversized = scratch.save_counting(
            collision_counts, only=is_oversized
        )
        candidates = scratch.save(lsh_entries.join(bucket_sizes, bucket_key))
        buckets = (
            candidates.filter(~is_oversized)
            .groupBy(*bucket_key)
            .agg(F.collect_set("fingerprint"))
        )
        forests.append(
            buckets.mapInArrow(
                partial(_build_spanning_edges, radius), "src long, dst long"
            )
        )
        if not n_oversized:
            return union_all(forests)
        lsh_entries = _refine_buckets(candidates.filter(is_oversized), radius)


def _refine_buckets(members: DataFrame, radius: int) -> DataFrame:
    """Pair each fingerprint with every refinement of its `mask`. `radius` bounds the mask count."""
    masks = [mask for (mask,) in members.select("mask").distinct().collect()]
    pairs = [
        (mask, refined)
        for mask in masks
        for refined in build_covering_masks(radius, mask)
    ]
    mask_lookup = F.broadcast(
        local_frame(members.sparkSession, pairs, "mask long, finer long")
    )
    return (
        members.join(mask_lookup, "mask")
        .selectExpr("fingerprint", "finer AS mask")
        .distinct()
    )


def _build_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints, offsets = flatten_values(batch.columns[-1])
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        bucket_end = offsets[1:][owners(offsets)]
        roots = np.arange(len(distinct))
        left = np.arange(len(fingerprints))
        for gap in count(1):
            left = left[left + gap < bucket_end[left]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + gap]).view("u8")
                )
                <= radius
            ]
            if len(matches):
                roots = union_find_roots(
                    len(roots), roots[node_ids[matches]], roots[node_ids[matches + gap]]
                )[roots]
        non_root = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"src": distinct[non_root], "dst": distinct[roots[non_root]]}
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Two rows are connected if their fingerprints differ in at most `radius` bits. Null and empty
    texts get fingerprint 0 and are matched normally. Rows with null or duplicate ids are still
    matched on their text; a component with only null ids has a null `component_id`. There is no
    limit on text length.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, radius, max_bucket_size
    )
    clustered = fingerprints.join(representatives, "fingerprint")
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicate_groups` group, by smallest id."""
    _, representatives = _cluster_fingerprints(
        docs, shingle_words, radius, MAX_BUCKET_SIZE
    )
    rows = docs.select(*_row_key_columns(), F.struct("*").alias("row"))
    rows = top_per_group(rows, _ROW_KEY, [row_hash(F.col("row"))], 1, "copy")
    return unpack_row_struct(
        rows.join(representatives.filter("leads").select("leader.*"), _ROW_KEY, "semi")
    )


def _row_key_columns() -> list[Column]:
    """Return the composite key that distinguishes rows with null or duplicate ids."""
    return [
        id_order().alias("id_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each fingerprint's cluster representative (`leader`).

    `leads` is true for the representative row's own fingerprint. All joins are between materialized
    tables, so adaptive execution can split the skewed key of a heavily duplicated text.
    """
    fingerprints = with_fingerprints(
        docs.select(F.col("doc_id").cast("long"), "text"), shingle_words
    )
    fingerprints = materialize(
        fingerprints.select("doc_id", *_row_key_columns(), "fingerprint")
    )
    first_row = F.min(F.struct(*_ROW_KEY, "doc_id")).alias("first")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(first_row))

    components = connected_components(
        build_fingerprint_edges(distinct, radius, max_bucket_size)
    )
    members = materialize(
        distinct.join(components, F.col("fingerprint") == F.col("node"))
    )
    min_by_component = materialize(
        members.groupBy("component").agg(F.min("first").alias("least"))
    )
    assignments = members.join(min_by_component, "component").select(
        "fingerprint", "least"
    )
    representative = F.coalesce("least", "first")
    representatives = distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint",
        representative.alias("leader"),
        (representative == F.col("first")).alias("leads"),
    )
    return fingerprints, materialize(representatives)
