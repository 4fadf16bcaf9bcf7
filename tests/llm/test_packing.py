from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tradetrail.llm import packing

SHAPE = packing.BatchShape(max_length=500, buckets=5, token_budget=2000)


def padded_tokens(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= n) for n, count in histogram.items()
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 99), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    min_tokens = min(
        padded_tokens(histogram, [*candidate, max_length]) for candidate in candidates
    )
    boundaries = packing.find_optimal_boundaries(histogram, buckets)
    assert (
        len(boundaries) <= buckets
        and padded_tokens(histogram, boundaries) == min_tokens
    )


def test_plan_assigns_each_token_once_within_batch_budget(docs, rows, monkeypatch):
    monkeypatch.setattr(packing, "LANE_SEQUENCES", 20)
    plan = packing.plan_batches(docs, F.length("text"), SHAPE).collect()
    lengths = [(doc_id, len(text or "")) for doc_id, text in rows]
    expected = [
        (i, start, min(500, n - start))
        for i, n in lengths
        for start in range(0, max(n, 1), 500)
    ]
    assert Counter(row[:3] for row in plan) == Counter(expected)
    assert all((row.batch_id is None) == (row.n_tokens == 0) for row in plan)

    boundaries = packing.find_optimal_boundaries(
        Counter(n for *_, n in expected if n), SHAPE.buckets
    )
    batches = defaultdict(list)
    for row in (row for row in plan if row.n_tokens):
        assert row.n_tokens + row.padding == min(
            b for b in boundaries if b >= row.n_tokens
        )
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 2000
        assert len(slots) == 2000 // length or (batch_id + 1, length) not in batches

    repartitioned_plan = packing.plan_batches(
        docs.repartition(5), F.length("text"), SHAPE
    ).collect()
    assert Counter(repartitioned_plan) == Counter(plan)


def test_sequences_are_padded_to_bucket_length(spark):
    docs = documents(spark, [(1, "1 2 3 4 5 6"), (2, "7"), (3, None), (4, "8 9 10 11")])
    ids = F.split("text", " ").cast("array<int>")
    packed_df = packing.pack_tokens(docs, ids, packing.BatchShape(4, 2, 8))
    batches = (
        packing.build_padded_batches(packed_df, pad_id=0).orderBy("batch_id").collect()
    )
    assert [sorted(zip(b.doc_ids, b.lengths, b.input_ids)) for b in batches] == [
        [(1, 2, [5, 6]), (2, 1, [7, 0])],
        [(1, 4, [1, 2, 3, 4]), (4, 4, [8, 9, 10, 11])],
    ]


def test_empty_input_returns_no_batches(no_docs):
    assert packing.plan_batches(no_docs, F.length("text")).collect() == []


def test_rejects_max_length_above_token_budget():
    with pytest.raises(ValueError):
        packing.BatchShape(max_length=10, token_budget=9)
