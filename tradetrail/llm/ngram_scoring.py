"""Document scoring with a stupid-backoff language model (Brants et al., 2007).

The model is a DataFrame rather than an in-memory object, and scoring takes four relational steps:

1. explode the documents into n-grams of every order;
2. group and count them, giving one table per order, partitioned by n-gram hash;
3. join the exploded n-grams to those tables, partition by partition;
4. back off where a count is missing, and sum the log scores per document.

N-grams are 64-bit hashes, shuffled as packed columns (see `blocks`). The order-0 table holds the
empty n-gram, which precedes every word, so the same join also provides the corpus size.
Orders above two are joined sequentially: an n-gram can only have a count if its prefix and suffix
(n-1)-grams both do, so all other n-grams are pruned before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradetrail.llm.arrays import unflatten_values, owners, run_offsets
from tradetrail.llm.blocks import BlockStore, BlockSizing
from tradetrail.llm.packed import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    GroupedKeys,
    HashedKeys,
    build_responses,
    unpack_responses,
)
from tradetrail.llm.words import Words, combine
from tradetrail.storage.scratch import materialize

ORDER = 3
BACKOFF = 0.4

# Nearly all words are in the vocabulary, so joining unigram counts first would prune few bigrams.
_MIN_PRUNED_ORDER = 3

_SCORE_SCHEMA = (
    "n_words long, log10_score double, perplexity double, matches array<long>"
)


@dataclass(frozen=True)
class NgramCounts:
    """N-gram count tables up to `order`, with one row per order (`topic`) and hash `shard`."""

    tables: DataFrame
    order: int
    shard_bits: int


def count_ngrams(
    corpus: DataFrame, order: int = ORDER, sizing: BlockSizing = BlockSizing()
) -> NgramCounts:
    """Count all n-grams in the corpus and write the counts to shared storage for `score_documents`."""
    store = BlockStore(corpus, sizing)
    ngrams_df = store.shards.deliver(_explode_ngrams(store, range(order + 1)), np.add)
    counts_df = materialize(_build_count_tables(ngrams_df, store.shards.bits, least=1))
    return NgramCounts(counts_df, order, store.shards.bits)


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    backoff: float = BACKOFF,
    sizing: BlockSizing = BlockSizing(),
) -> DataFrame:
    """Score every row with `model`, adding `n_words`, `log10_score`, `perplexity` and `matches`.

    Text is split on ASCII whitespace, without normalisation. A word's score is the count of the
    longest known n-gram ending in it, divided by the count of that n-gram's context and multiplied
    by `backoff` for each longer n-gram in the document that the model lacks. An unknown word backs
    off once more, to a count of 1. `matches[n]` is the number of words scored at order `n`.

    Null and empty texts have no words, a score of 0 and a null perplexity. Ids are not used, so
    they may be null or duplicated. There is no limit on text length.
    """
    store = BlockStore(docs, sizing, model.shard_bits)

    def lookup_counts(orders: Sequence[int], ngrams_df: DataFrame) -> DataFrame:
        counts_df = model.tables.where(F.col("topic").isin(*orders))
        if store.shards.bits > model.shard_bits:
            counts_df = _build_count_tables(counts_df, store.shards.bits, least=1)
        return _join_counts(ngrams_df, counts_df)

    return _score_blocks(
        store, model.order, lookup_counts, backoff, leave_own_out=False
    )


def score_leave_one_out(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    sizing: BlockSizing = BlockSizing(),
) -> DataFrame:
    """Like `score_documents`, but score each row against the counts from all other rows.

    Including a document's own n-grams would make even noise score well. Once they are excluded, an
    n-gram that occurs only once has a count of 0, so it can be dropped without affecting scores.
    """
    store = BlockStore(docs, sizing)

    def lookup_counts(_: Sequence[int], ngrams_df: DataFrame) -> DataFrame:
        return _join_counts(
            ngrams_df, _build_count_tables(ngrams_df, store.shards.bits, least=2)
        )

    return _score_blocks(store, order, lookup_counts, backoff, leave_own_out=True)


def _score_blocks(
    store: BlockStore,
    order: int,
    lookup_counts: Callable,
    backoff: float,
    leave_own_out: bool,
) -> DataFrame:
    if order < 1:
        raise ValueError("the order is at least 1")
    joined, orders = None, range(order + 1)
    for step_orders in [
        orders[:_MIN_PRUNED_ORDER],
        *([n] for n in orders[_MIN_PRUNED_ORDER:]),
    ]:
        ngrams_df = _explode_ngrams(store, step_orders, joined, leave_own_out)
        responses_df = materialize(
            store.shards.consult(
                ngrams_df,
                np.add,
                _get_table_counts,
                partial(lookup_counts, step_orders),
            )
        )
        joined = responses_df if joined is None else joined.union(responses_df)
    return store.annotate(
        partial(_sum_scores, order, backoff, leave_own_out), _SCORE_SCHEMA, joined
    )


def _get_table_counts(
    own: np.ndarray, at_relay: np.ndarray, in_table: np.ndarray
) -> np.ndarray:
    return in_table


class _BlockNgrams:
    """A block's n-grams, indexed by their last word, with the counts `joined` so far."""

    def __init__(self, docs: pa.Table, joined: pa.Table, leave_own_out: bool):
        self.words = Words(docs["text"])
        self._joined = joined
        self._leave_own_out = leave_own_out
        self.place = np.arange(len(self.words)) - self.words.offsets[self.words.text_of]
        self._single = self.words.hashes()
        self._latest = {}

    def wanted(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word indices and hashes of the n-grams that may have a count."""
        is_candidate = self.place >= n - 1
        if n >= _MIN_PRUNED_ORDER and self._joined.num_rows:
            has_count = self.counts(n - 1) > 0
            is_candidate &= has_count & np.roll(has_count, 1)
        end_idx = np.flatnonzero(is_candidate)
        word_hashes = (self._single[end_idx - lag] for lag in range(n))
        return end_idx, reduce(combine, word_hashes, np.zeros(len(end_idx), np.uint64))

    def counts(self, n: int) -> np.ndarray:
        """Return the count of the n-gram ending at each word, or 0 if there is none."""
        if n not in self._latest:
            end_idx, hashes = self.wanted(n)
            by_hash = np.argsort(hashes)
            ngram_ids = owners(run_offsets(hashes[by_hash])).astype(np.int64)
            end_idx = np.sort(ngram_ids << 32 | end_idx[by_hash]) & 0xFFFF_FFFF
            ngram_counts = unpack_responses(self._joined, n)[ngram_ids]
            if self._leave_own_out:
                in_doc_counts = np.diff(
                    run_offsets(ngram_ids, self.words.text_of[end_idx])
                )
                ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
            self._latest = {n: np.zeros(len(self.words), np.int64)}
            self._latest[n][end_idx] = ngram_counts.clip(min=0)
        return self._latest[n]


def _explode_ngrams(
    store: BlockStore,
    orders: Sequence[int],
    joined: DataFrame | None = None,
    leave_own_out: bool = False,
) -> DataFrame:
    """Return each block's distinct n-grams of the given `orders`, with their per-block counts."""

    def explode_block(
        docs: pa.Table, responses: pa.Table
    ) -> Iterator[tuple[int, HashedKeys]]:
        ngrams = _BlockNgrams(docs, responses, leave_own_out)
        for n in orders:
            yield n, HashedKeys(*np.unique(ngrams.wanted(n)[1], return_counts=True))

    return store.ask(explode_block, joined)


def _build_count_tables(ngrams_df: DataFrame, shard_bits: int, least: int) -> DataFrame:
    """Build the count tables, dropping n-grams that occur fewer than `least` times."""

    def count_partition(key: tuple, rows: pa.Table) -> pa.Table:
        hashes, totals, _ = GroupedKeys(HashedKeys.of(rows), np.add).distinct
        frequent_keys = HashedKeys(hashes[totals >= least], totals[totals >= least])
        return frequent_keys.questions(key[0].as_py(), 0, shard_bits)

    partitions = ngrams_df.groupBy("topic", "shard")
    return partitions.applyInArrow(count_partition, from_arrow_schema(REQUEST_SCHEMA))


def _join_counts(ngrams_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Look up each sender's n-gram counts with a left merge join; unknown n-grams get 0."""

    def join_partition(requests: pa.Table, count_table: pa.Table) -> pa.Table:
        requested_hashes, (table_hashes, counts, _) = HashedKeys.of(
            requests
        ).hashes, HashedKeys.of(count_table)
        positions = np.searchsorted(table_hashes, requested_hashes)
        is_match = np.append(table_hashes, np.uint64(0))[positions] == requested_hashes
        return build_responses(requests, np.append(counts, 0)[positions] * is_match)

    cogrouped = ngrams_df.groupBy("topic", "shard").cogroup(
        counts_df.groupBy("topic", "shard")
    )
    return cogrouped.applyInArrow(join_partition, from_arrow_schema(RESPONSE_SCHEMA))


def _sum_scores(
    order: int, backoff: float, leave_own_out: bool, docs: pa.Table, joined: pa.Table
) -> dict:
    ngrams = _BlockNgrams(docs, joined, leave_own_out)
    words = ngrams.words
    context_counts = ngrams.counts(0).clip(min=1)
    score = 1 / context_counts
    matched_order = np.zeros(len(words), np.int64)
    for n in range(1, order + 1):
        counts = ngrams.counts(n)
        np.divide(
            counts, np.maximum(context_counts, counts), out=score, where=counts > 0
        )
        matched_order[counts > 0], context_counts = n, np.roll(counts, 1)
    score *= (backoff ** np.arange(order + 1))[
        np.minimum(ngrams.place + 1, order) - matched_order
    ]

    n_words = np.diff(words.offsets)
    log10_score = words.sum_per_text(np.log10(score)).astype(float)
    match_offsets = np.arange(docs.num_rows + 1) * (order + 1)
    return {
        "n_words": n_words,
        "log10_score": log10_score,
        "perplexity": pa.array(
            10 ** (-log10_score / np.maximum(n_words, 1)), mask=n_words == 0
        ),
        "matches": unflatten_values(
            np.bincount(
                match_offsets[words.text_of] + matched_order, None, match_offsets[-1]
            ),
            match_offsets,
        ),
    }
