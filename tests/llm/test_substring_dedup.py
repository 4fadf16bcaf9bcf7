import random
from collections import Counter

import pytest

from tests.llm.corpus import documents, id_rank, random_text, split
from tests.support.compare import get_executed_plan
from tradetrail.llm.blocks import BlockSizing
from tradetrail.llm.substring_dedup import (
    find_longest_repeats,
    remove_repeated_passages,
)


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def expected_words(rows, length):
    first_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: id_rank(row[0])):
        for window in sliding_windows(split(text), length):
            first_rank.setdefault(window, id_rank(doc_id))
    for doc_id, text in rows:
        words = split(text)
        repeat_starts = [
            i
            for i, w in enumerate(sliding_windows(words, length))
            if first_rank[w] < id_rank(doc_id)
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(length)
        }
        kept_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_words


def assert_matches_brute_force(deduped_rows, rows, length):
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(split(r.kept_text)))
        for r in deduped_rows
    ]
    assert Counter(actual) == Counter(expected_words(rows, length))


@pytest.mark.parametrize(
    "window, sizing",
    [
        (13, BlockSizing()),
        (13, BlockSizing(4000)),
        (13, BlockSizing(4000, fan_out_bits=3)),
        (3, BlockSizing(20_000)),
    ],
    ids=["few blocks", "many blocks", "two steps of relays", "one level"],
)
def test_removal_matches_brute_force(docs, rows, window, sizing):
    deduped_rows = remove_repeated_passages(docs, window, sizing=sizing).collect()
    assert_matches_brute_force(deduped_rows, rows, window)
    for row in deduped_rows:
        removed_positions = {
            i for span in row.removed for i in range(span.start, span.stop)
        }
        assert [
            w for i, w in enumerate(split(row.text)) if i not in removed_positions
        ] == split(row.kept_text)
        assert row.n_removed or row.kept_text == (row.text or "")
        assert row.block == "block"


def test_dense_repeats_do_not_span_document_boundaries(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, random_text(rng, rng.randrange(25), vocabulary=2))
        for doc_id in range(300)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), 11, 1, BlockSizing(2000, fan_out_bits=2)
    )
    assert_matches_brute_force(deduped_df.collect(), rows, 11)


def test_removal_preserves_surrounding_line_breaks(spark):
    rows = [(1, "a b c"), (2, "Title\n\na  b\nc\nThe end.\n"), (3, "a b c")]
    deduped_rows = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in deduped_rows] == [
        "a b c",
        "Title\n\nThe end.\n",
        "",
    ]


def test_window_doubles_until_no_repeats_remain(spark):
    def make_passage(prefix, length):
        return " ".join(f"{prefix}{i}" for i in range(length))

    rows = [
        (n, f"{copy} {make_passage(f'p{n}x', n)}")
        for n in (3, 4, 15, 16, 40)
        for copy in "ab"
    ]
    actual = find_longest_repeats(
        documents(spark, [*rows, (0, None)]), sizing=BlockSizing(200)
    ).collect()
    assert {r.doc_id: r.repeat_words for r in actual} == {
        0: 0,
        3: 0,
        4: 4,
        15: 8,
        16: 16,
        40: 32,
    }


def test_join_does_not_shuffle_bucketed_text(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "nothing here repeats at all")])
    )
    plan = get_executed_plan(deduped_df)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("blocks_")
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
