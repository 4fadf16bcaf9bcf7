"""Substring deduplication: remove passages found in an earlier document, using prefix doubling.

A window of words can only repeat if both of its halves do. Short windows are therefore tested
first, and only those that repeat are doubled in length and tested again. This continues until no
candidates remain or the target length is reached, where the halves may overlap.

Each level is one exchange of hashes between blocks and shards (see `blocks`), and its responses,
one bit per hash, are persisted. Lower levels use truncated hashes, since a collision there only
delays pruning a candidate. The final level compares 96 bits.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradetrail.llm.arrays import unflatten_values, run_offsets
from tradetrail.llm.blocks import BlockStore, BlockSizing
from tradetrail.llm.packed import (
    RESPONSE_SCHEMA,
    GroupedKeys,
    HashedKeys,
    build_responses,
    unpack_responses,
)
from tradetrail.llm.words import Words, combine, mix64
from tradetrail.storage.scratch import ScratchSpace

WINDOW_WORDS = 13

# Nearly all windows shorter than this repeat, so testing them would prune few candidates.
FIRST_LEVEL_WORDS = 4

_SHORT_HASH_MASK = 0xFFFF_FFFF_FFFF_0000
_RANGES_TYPE = "array<struct<start long, stop long>>"
_REMOVAL_SCHEMA = (
    f"n_words long, n_removed long, removed {_RANGES_TYPE}, kept_text string"
)


class _Level(NamedTuple):
    """One window length in the search.

    The final level (`decides`) checks whether a window occurs in a document with a smaller id.
    Other levels check whether it occurs more than once.
    """

    length: int
    decides: bool

    @property
    def merge(self) -> np.ufunc:
        return np.minimum if self.decides else np.add

    def settle(
        self, values: np.ndarray, merged: np.ndarray, found_upstream: np.ndarray
    ) -> np.ndarray:
        return (merged < values if self.decides else merged > 1) | (found_upstream > 0)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    initial_window: int = FIRST_LEVEL_WORDS,
    sizing: BlockSizing = BlockSizing(),
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, not the text left after removal. Every row is returned, with
    `n_words`, `n_removed`, the `removed` word index ranges and `kept_text`, which preserves the
    remaining whitespace.

    A null text has no words and an empty `kept_text`. Repeats within a document, or between rows
    with the same id, are retained. Null ids sort last. There is no limit on text length.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    store = BlockStore(docs, sizing)
    levels, responses = _search(store, min(initial_window, window), window)
    return store.annotate(partial(_remove_passages, levels), _REMOVAL_SCHEMA, responses)


def find_longest_repeats(
    docs: DataFrame,
    initial_window: int = FIRST_LEVEL_WORDS,
    sizing: BlockSizing = BlockSizing(),
) -> DataFrame:
    """Add `repeat_words`, the longest tested window length at which the row has a repeat.

    Useful for choosing a window size. The row's longest passage that occurs more than once in the
    corpus has at least that many words and fewer than twice as many. The value is 0 if no passage
    of `initial_window` words repeats, including for null texts.
    """
    store = BlockStore(docs, sizing)
    levels, responses = _search(store, initial_window, None)
    return store.annotate(
        partial(_compute_repeat_lengths, levels), "repeat_words long", responses
    )


def _search(
    store: BlockStore, length: int, max_length: int | None
) -> tuple[list[_Level], DataFrame]:
    """Run levels starting at `length` until `max_length` is reached or no window repeats."""
    if length < 1:
        raise ValueError("the first level has at least one word")
    levels, responses = [], None
    while True:
        levels = [*levels, level := _Level(length, decides=length == max_length)]
        requests = store.ask(partial(_get_candidates, levels), responses)
        respond = partial(_resolve_lookups, level)
        new_responses = store.shards.consult(
            requests, level.merge, level.settle, respond
        )
        new_responses, n_hits = ScratchSpace(new_responses.sparkSession).save_counting(
            new_responses, F.col("has_any")
        )
        responses = (
            new_responses if responses is None else responses.union(new_responses)
        )
        if length == max_length or not n_hits:
            return levels, responses
        length = 2 * length if max_length is None else min(2 * length, max_length)


def _resolve_lookups(level: _Level, questions: DataFrame) -> DataFrame:
    def resolve_shard(request_table: pa.Table) -> pa.Table:
        grouped = GroupedKeys(keys := HashedKeys.of(request_table), level.merge)
        return build_responses(
            request_table,
            level.settle(keys.values, grouped.spread(grouped.distinct.values), 0),
        )

    return questions.groupBy("shard").applyInArrow(
        resolve_shard, from_arrow_schema(RESPONSE_SCHEMA)
    )


class _CandidateWindows:
    """A block's candidate windows at one level, with their start positions, grouped by hash."""

    def __init__(
        self, level: _Level, starts: np.ndarray, part_hashes: tuple, ids: np.ndarray
    ):
        """`part_hashes` holds each window's left and right hash; `ids` holds each word's doc id."""
        self.level = level
        self.starts = starts
        self._hashes = combine(*part_hashes)
        if level.decides:
            check_hashes = combine(mix64(part_hashes[1]), part_hashes[0]) >> 32
            keys = HashedKeys(self._hashes, ids[starts], check_hashes.view(np.int64))
        else:
            keys = HashedKeys(
                self._hashes & _SHORT_HASH_MASK, np.ones(len(starts), np.int8)
            )
        self._own = keys.values
        self.grouped = GroupedKeys(keys, level.merge)

    @classmethod
    def everywhere(
        cls, level: _Level, words: Words, ids: np.ndarray
    ) -> _CandidateWindows:
        hashes = words.hashes()
        n_windows = max(0, len(words) - level.length + 1)
        prefix_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(level.length - 1):
            prefix_hashes = combine(prefix_hashes, hashes[offset : offset + n_windows])
        starts = np.flatnonzero(
            words.text_of[:n_windows] == words.text_of[level.length - 1 :]
        )
        return cls(
            level,
            starts,
            (prefix_hashes[starts], hashes[starts + level.length - 1]),
            ids,
        )

    def extended(
        self, level: _Level, words: Words, ids: np.ndarray, answers: pa.Table
    ) -> _CandidateWindows:
        """Return the next level's windows whose prefix and suffix both repeat at this level."""
        is_repeated = self.found(answers)
        step = level.length - self.level.length
        starts = self.starts[is_repeated]
        hashes = self._hashes[is_repeated]
        index_by_start = np.full(len(words) + step, -1)
        index_by_start[starts] = np.arange(len(starts))
        suffix_idx = index_by_start[starts + step]
        is_valid = (suffix_idx >= 0) & (
            words.text_of[starts] == words.text_of[starts[suffix_idx]]
        )
        return _CandidateWindows(
            level,
            starts[is_valid],
            (hashes[is_valid], hashes[suffix_idx[is_valid]]),
            ids,
        )

    def found(self, answers: pa.Table) -> np.ndarray:
        """Flag this level's duplicate windows, combining local matches with shard responses."""
        per_key_values = (
            self.grouped.distinct.values,
            unpack_responses(answers, self.level.length) > 0,
        )
        if self.level.decides:
            return self.level.settle(
                self._own, *map(self.grouped.spread, per_key_values)
            )
        return self.grouped.spread(self.level.settle(1, *per_key_values))


def _iter_level_candidates(
    levels: Sequence[_Level], docs: pa.Table, words: Words, answers: pa.Table
) -> Iterator[_CandidateWindows]:
    """Yield a block's candidates for each level. Recomputing them is cheaper than storing them."""
    ids = docs["id"].to_numpy()[words.text_of]
    yield (windows := _CandidateWindows.everywhere(levels[0], words, ids))
    for level in levels[1:]:
        yield (windows := windows.extended(level, words, ids, answers))


def _get_candidates(
    levels: Sequence[_Level], docs: pa.Table, answers: pa.Table
) -> list[tuple]:
    (windows,) = deque(
        _iter_level_candidates(levels, docs, Words(docs["text"]), answers), maxlen=1
    )
    return [(windows.level.length, windows.grouped.distinct)]


def _remove_passages(
    levels: Sequence[_Level], docs: pa.Table, answers: pa.Table
) -> dict:
    words = Words(docs["text"])
    starts = np.empty(0, np.int64)
    if levels[-1].decides:
        (windows,) = deque(
            _iter_level_candidates(levels, docs, words, answers), maxlen=1
        )
        starts = windows.starts[windows.found(answers)]

    # Merge overlapping or adjacent windows in the same document into one range.
    length = levels[-1].length
    range_offsets = run_offsets(
        np.cumsum(np.diff(starts, prepend=0) > length), words.text_of[starts]
    )
    range_starts = starts[range_offsets[:-1]]
    range_stops = starts[range_offsets[1:] - 1] + length
    doc_indices = words.text_of[range_starts]
    doc_offsets = words.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [range_starts - doc_offsets, range_stops - doc_offsets], ["start", "stop"]
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(
            doc_indices, range_stops - range_starts, docs.num_rows
        ).astype(np.int64),
        "removed": unflatten_values(
            spans, np.searchsorted(range_starts, words.offsets)
        ),
        "kept_text": words.without(range_starts, range_stops),
    }


def _compute_repeat_lengths(
    levels: Sequence[_Level], docs: pa.Table, answers: pa.Table
) -> dict:
    words = Words(docs["text"])
    repeat_lengths = np.zeros(docs.num_rows, np.int64)
    for windows in _iter_level_candidates(levels, docs, words, answers):
        repeat_lengths[words.text_of[windows.starts[windows.found(answers)]]] = (
            windows.level.length
        )
    return {"repeat_words": repeat_lengths}
