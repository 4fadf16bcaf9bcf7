"""Tests that the block-to-shard shuffle keeps tasks small and preserves numeric values exactly."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tradetrail.llm.blocks import BlockStore, BlockSizing
from tradetrail.llm.packed import (
    GroupedKeys,
    HashedKeys,
    build_responses,
    unpack_responses,
)
from tradetrail.llm.words import Words


def test_packing_round_trip_is_lossless():
    hashes = np.array([0, 1, 2**63, 2**63 + 256, 2**64 - 1], np.uint64)
    keys = HashedKeys(hashes, np.array([0, 0, -1, 2**63 - 1, 256]), np.arange(5))
    requests = keys.questions(topic=7, sender=1, shard_bits=2)
    assert requests["shard"].to_pylist() == [0, 2, 3]
    assert all(map(np.array_equal, HashedKeys.of(requests), keys))
    assert np.array_equal(
        unpack_responses(build_responses(requests, keys.values).take([2, 0, 1]), 7),
        keys.values,
    )


def test_colliding_hashes_are_grouped_by_check_value():
    keys = HashedKeys(
        np.full(4, 9, np.uint64), np.array([1, 20, 300, 4000]), np.array([5, 4, 5, 4])
    )
    grouped = GroupedKeys(keys, np.add)
    assert grouped.spread(grouped.distinct.values).tolist() == [301, 4020, 301, 4020]


def test_hot_key_is_preaggregated_before_reaching_its_shard(spark):
    def count_words(docs, _):
        return [
            (
                1,
                HashedKeys(
                    *np.unique(Words(docs["text"]).hashes(), return_counts=True)
                ),
            )
        ]

    store = BlockStore(
        documents(spark, [(n, "hot " * 25) for n in range(200)]), BlockSizing(100, 3)
    )
    requests_df = store.ask(count_words)
    shuffled = store.shards.deliver(requests_df, np.add).toArrow()
    assert requests_df.select(F.count_distinct("sender")).first()[0] == 200
    assert shuffled.num_rows <= 8 and HashedKeys.of(shuffled).values.sum() == 5000
