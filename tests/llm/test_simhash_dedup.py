import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import CONFLICTING_COLUMNS, connected_components, id_rank
from tradetrail.frames import local_frame
from tradetrail.llm import simhash_dedup

ALL_BITS = 2**64 - 1


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(fingerprints, radius):
    unsigned = [value & ALL_BITS for value in fingerprints]
    return connected_components(
        len(unsigned), lambda a, b: (unsigned[a] ^ unsigned[b]).bit_count() <= radius
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_covering_masks_tolerate_any_bit_flips_within_radius(radius):
    masks = simhash_dedup.build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(2**bit for bit in bits) for mask in masks)


def test_refined_masks_preserve_covering_guarantee():
    for parent_mask in simhash_dedup.build_covering_masks(2):
        masks = simhash_dedup.build_covering_masks(2, parent_mask)
        assert all(mask & parent_mask == parent_mask != mask for mask in masks)
        for bit_a, bit_b in combinations(
            [bit for bit in range(64) if not parent_mask >> bit & 1], 2
        ):
            assert any(not mask & (2**bit_a + 2**bit_b) for mask in masks)


@pytest.mark.parametrize("bucket_limit", [512, 8])
def test_dense_fingerprint_components_match_brute_force(spark, bucket_limit):
    rng = random.Random(5)
    bit_flips = [rng.sample([*range(30), 63], rng.randrange(7)) for _ in range(500)]
    fingerprints = list({sum(2**bit for bit in bits) - 2**63 for bits in bit_flips})
    fingerprints_df = local_frame(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = set(
        map(
            frozenset,
            simhash_dedup.build_fingerprint_edges(
                fingerprints_df, 2, bucket_limit
            ).collect(),
        )
    )
    actual = connected_components(
        len(fingerprints),
        lambda a, b: frozenset([fingerprints[a], fingerprints[b]]) in edges,
    )
    assert actual == group_by_hamming_distance(fingerprints, 2)


def test_groups_and_deduplicated_rows_match_brute_force(docs, rows):
    fingerprints = [simhash(text) for _, text in rows]
    groups = group_by_hamming_distance(fingerprints, 2)
    min_ids = [min((rows[i][0] for i in group), key=id_rank) for group in groups]
    assert any(len({fingerprints[i] for i in group}) > 1 for group in groups)

    actual = simhash_dedup.find_near_duplicate_groups(docs).collect()
    expected = Counter(zip((doc_id for doc_id, _ in rows), fingerprints, min_ids))
    assert (
        Counter((r.doc_id, r.fingerprint & ALL_BITS, r.component_id) for r in actual)
        == expected
    )

    deduped_rows = simhash_dedup.drop_near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in deduped_rows) == Counter(
        min_ids[n] for n in set(map(min, groups))
    )
    assert all(
        row[:2] in rows and list(row[2:]) == CONFLICTING_COLUMNS for row in deduped_rows
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash_dedup.find_near_duplicate_groups(no_docs).collect() == []
