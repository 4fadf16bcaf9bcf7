import math
from collections import Counter

import pytest

from tests.llm.corpus import documents, split
from tests.support.compare import assert_rows
from tradetrail.llm.blocks import BlockSizing
from tradetrail.llm.ngram_scoring import (
    count_ngrams,
    score_leave_one_out,
    score_documents,
)

SCORES = ["doc_id", "n_words", "matches", "log10_score", "perplexity"]


def count_text_ngrams(text, order):
    words = split(text)
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(end, order) + 1)
    )


def expected_scores(rows, corpus, order, leave_own_out):
    counts = Counter()
    for _, text in corpus:
        counts.update(count_text_ngrams(text, order))
    for doc_id, text in rows:
        held_out_counts = count_text_ngrams(text if leave_own_out else "", order)
        words = split(text)
        log10_score, matches = 0.0, [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            weight = 1.0
            while ngram and counts[ngram] == held_out_counts[ngram]:
                ngram, weight = ngram[1:], weight * 0.4
            ngram_count = counts[ngram] - held_out_counts[ngram] if ngram else 1
            log10_score += math.log10(
                weight
                * ngram_count
                / max(counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
            )
            matches[len(ngram)] += 1
        perplexity = 10 ** (-log10_score / len(words)) if words else None
        yield dict(zip(SCORES, (doc_id, len(words), matches, log10_score, perplexity)))


@pytest.mark.parametrize(
    "order, sizing",
    [
        (3, BlockSizing()),
        (4, BlockSizing(20_000, fan_out_bits=3)),
        (1, BlockSizing(50_000)),
    ],
)
def test_leave_one_out_scores_match_brute_force(docs, rows, order, sizing):
    scores_df = score_leave_one_out(docs, order, sizing=sizing)
    assert_rows(
        scores_df.select(SCORES), expected_scores(rows, rows, order, leave_own_out=True)
    )


@pytest.mark.parametrize(
    "known, block_bytes", [(50, 30_000), (50, 1 << 23), (0, 30_000)]
)
def test_reference_corpus_scores_match_brute_force(
    spark, docs, rows, known, block_bytes
):
    model = count_ngrams(
        documents(spark, rows[:known]), sizing=BlockSizing(5000, fan_out_bits=2)
    )
    scores_df = score_documents(docs, model, sizing=BlockSizing(block_bytes))
    assert_rows(
        scores_df.select(SCORES),
        expected_scores(rows, rows[:known], 3, leave_own_out=False),
    )


def test_shuffled_words_have_higher_perplexity(spark):
    rows = [(n, f"the cat sat on the mat {n}") for n in range(5)] + [
        (9, "mat the on sat cat the")
    ]
    assert (
        score_leave_one_out(documents(spark, rows))
        .orderBy("perplexity")
        .tail(1)[0]
        .doc_id
        == 9
    )


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert score_leave_one_out(no_docs).collect() == []
    scores_df = score_leave_one_out(documents(spark, [(1, None)])).select(SCORES)
    assert scores_df.collect() == [(1, 0, [0, 0, 0, 0], 0.0, None)]
