"""Byte-pair encoding (BPE) with forced-boundary splitting, and decoding.

If two adjacent bytes never appear next to each other in any vocabulary token, no merge can join
them, so the position between them is a forced boundary. The fragments between these boundaries are
deduplicated per batch and encoded independently, and their tokens are concatenated.
"""

import heapq
import json
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradetrail.llm.arrays import (
    sliced_batch_udf,
    unflatten_bytes,
    unflatten_values,
    flatten_bytes,
    flatten_values,
    lengths_to_offsets,
    owners,
    run_offsets,
)
from tradetrail.llm.pretokenizer import (
    Pretokenizer,
    build_byte_decoder,
    find_word_boundaries,
)
from tradetrail.llm.words import mix64

# Fragments of up to this many bytes use the vectorized path, with one merge per fragment per step.
# Longer ones are merged individually with a heap to avoid quadratic cost in their length.
SHORT_FRAGMENT_LENGTH = 48

# Larger slices have a higher share of duplicate words, which are encoded only once.
ENCODE_SLICE_BYTES = 16 << 20

# Small enough for a batch's working arrays to fit in the CPU cache.
_FRAGMENT_BATCH_SIZE = 8192

_REMOVED = -1
_SLOT_BITS = 18


class MergeTable:
    """Ranked BPE merge rules. The lowest rank applies first, and ties go to the leftmost pair."""

    def __init__(self, pairs: list[list[str]], ids: dict[str, int]):
        rank_by_pair = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._none = len(pairs)

        # Build a hash table: pairs sorted by hash, plus the start offset of each hash slot.
        pair_keys = np.array([*rank_by_pair], np.uint64)
        ranks = np.array([*rank_by_pair.values()], np.int64)
        order = np.argsort(mix64(pair_keys))
        self._pairs, self._ranks = pair_keys[order], np.append(ranks[order], self._none)
        self._hashes = np.append(mix64(self._pairs), np.uint64(2**64 - 1))
        slots = np.arange(1 << _SLOT_BITS, dtype=np.uint64) << (64 - _SLOT_BITS)
        self._slot_starts = np.searchsorted(self._hashes, slots).astype(np.int32)
        self._results = np.array([ids[left + right] for left, right in pairs], np.int64)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge each fragment's single-byte tokens and return its resulting token ids."""
        tokens = symbols.astype(np.int64)
        fragment_ids = owners(offsets)
        is_long = np.diff(offsets) > SHORT_FRAGMENT_LENGTH
        self._merge_side_by_side(
            tokens, fragment_ids, np.flatnonzero(~is_long[fragment_ids])
        )
        if is_long.any():
            rank_by_pair = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
            for start, stop in zip(offsets[:-1][is_long], offsets[1:][is_long]):
                tokens[start:stop] = self._merge_alone(
                    tokens[start:stop].tolist(), rank_by_pair
                )
        keep_mask = tokens != _REMOVED
        return unflatten_values(
            tokens[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]
        )

    def _look_up(self, pairs: np.ndarray) -> np.ndarray:
        hashes = mix64(pairs.view(np.uint64))
        positions = self._slot_starts[
            (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < hashes[pending]]
        return np.where(
            self._hashes[positions] == hashes, self._ranks[positions], self._none
        )

    def _merge_side_by_side(
        self, tokens: np.ndarray, fragment_ids: np.ndarray, active: np.ndarray
    ) -> None:
        ranks = np.full(len(active), self._none)
        changed = np.ones(len(active), bool)
        while len(active):
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            left, right = active[stale], active[stale + 1]
            pair_ranks = self._look_up(tokens[left] << 32 | tokens[right])
            ranks[stale] = np.where(
                fragment_ids[left] == fragment_ids[right], pair_ranks, self._none
            )
            ranks[-1] = self._none

            offsets = run_offsets(fragment_ids[active])
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), offsets[:-1]
            )
            has_merge = best >> 32 < self._none
            merge_pos = best[has_merge] & 0xFFFF_FFFF
            tokens[active[merge_pos]], tokens[active[merge_pos + 1]] = (
                self._results[ranks[merge_pos]],
                _REMOVED,
            )

            keep_mask = np.repeat(has_merge, np.diff(offsets))
            changed = np.zeros(len(active), bool)
            keep_mask[merge_pos + 1], changed[merge_pos] = False, True
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            changed = changed[keep_mask]

    def _merge_alone(
        self, tokens: list[int], rank_by_pair: dict[int, int]
    ) -> list[int]:
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or next_pos[left] == end:
                return None
            return rank_by_pair.get(tokens[left] << 32 | tokens[next_pos[left]])

        heap = sorted(
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            tokens[left], tokens[next_pos[left]] = int(self._results[rank]), _REMOVED
            next_pos[left] = next_pos[next_pos[left]]
            prev_pos[next_pos[left]] = left
            for pos in (prev_pos[left], left):
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))
        return tokens


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a `tokenizers` file. Executors don't need the file.

    The pre-tokenizer must end a word before a space, as the standard ones do. Special token strings
    in the input are encoded as those tokens, and no special tokens are added.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        self._decodes_bytes = spec["decoder"] is not None
        if (
            model["type"] != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or (self._decodes_bytes and spec["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = build_byte_decoder()
        self._pretokenizer = Pretokenizer(tokenizer, spec)
        self._merges = MergeTable(model["merges"], ids)

        special_tokens = self._pretokenizer.special
        byte_chars = sorted(alphabet, key=alphabet.get)
        byte_token_ids = [
            ids[char + ending] for char in byte_chars for ending in ("", suffix)
        ]
        self._symbol_ids = np.array(
            [*byte_token_ids, *(i for i in special_tokens.values() for _ in range(2))]
        )
        self._joinable = np.zeros((len(self._symbol_ids),) * 2, bool)
        for token in ids.keys() - special_tokens.keys():
            symbols = [
                2 * byte
                for byte in _token_to_bytes(token.removesuffix(suffix), alphabet)
            ]
            for left, right in pairwise(symbols):
                self._joinable[left, right] = True
            if len(symbols) > 1 and token.endswith(suffix):
                self._joinable[symbols[-2], symbols[-1] + 1] = True

        token_strings = map(
            tokenizer.id_to_token, range(max((ids | special_tokens).values()) + 1)
        )
        byte_decoder = alphabet if self._decodes_bytes else {}
        self._spellings = pa.array(
            [text and _token_to_bytes(text, byte_decoder) for text in token_strings],
            pa.binary(),
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        boundaries = find_word_boundaries(data, offsets)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        tokens = self._encode_words(words.dictionary.cast(pa.large_string()))
        return _concatenate_lists(
            tokens.take(words.indices), np.searchsorted(boundaries, offsets)
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_values(id_lists)
        is_known = (ids >= 0) & (ids < len(self._spellings))
        is_known[is_known] = self._spellings.is_valid().to_numpy(False)[
            ids[is_known].astype(np.int64)
        ]
        token_bytes = self._spellings.take(ids[is_known].astype(np.int64))
        separator = b"" if self._decodes_bytes else b" "
        joined = pc.binary_join(
            unflatten_values(token_bytes, lengths_to_offsets(is_known)[offsets]),
            separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def fragments(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words' concatenated symbols, the forced boundaries and the word offsets."""
        symbols, word_offsets = self._pretokenizer.symbols(words)
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[symbols[:-1], symbols[1:]]
        return symbols, np.flatnonzero(is_boundary), word_offsets

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        symbols, boundaries, word_offsets = self.fragments(words)
        fragments = unflatten_bytes(
            symbols.view(np.uint8), 2 * boundaries
        ).dictionary_encode()
        merged = []
        for start in range(0, len(fragments.dictionary) + 1, _FRAGMENT_BATCH_SIZE):
            batch_bytes, offsets = flatten_bytes(
                fragments.dictionary.slice(start, _FRAGMENT_BATCH_SIZE)
            )
            merged.append(
                self._merges.apply(
                    self._symbol_ids[batch_bytes.view("u2")], offsets // 2
                )
            )
        tokens = pa.concat_arrays(merged).take(fragments.indices)
        return _concatenate_lists(tokens, np.searchsorted(boundaries, word_offsets))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids without truncation. Null or empty text yields an empty array.

    Invalid UTF-8 bytes are treated as U+FFFD. Each row is encoded independently, so row ids,
    duplicates and other columns don't affect the result.
    """
    return apply_encoding_udf(vocabulary.encode_batch, "array<int>", text)


def count_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the number of token ids that `encode` produces."""

    def count(texts: pa.Array) -> pa.Array:
        return vocabulary.encode_batch(texts).value_lengths().cast(pa.int64())

    return apply_encoding_udf(count, "long", text)


def apply_encoding_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply a function built on `Vocabulary.encode_batch` to a text column as a UDF."""
    valid_text = F.make_valid_utf8(text.cast("string"))
    return sliced_batch_udf(batch_fn, return_type, ENCODE_SLICE_BYTES)(valid_text)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. A null array yields an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD. If the vocabulary has
    no decoder, its raw token strings are joined with spaces.
    """
    return sliced_batch_udf(vocabulary.decode_batch, "string")(token_ids)


def _token_to_bytes(token: str, byte_decoder: dict[str, int]) -> bytes:
    return (
        bytes(map(byte_decoder.get, token))
        if byte_decoder.keys() >= set(token)
        else token.encode()
    )


def _concatenate_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `bounds`."""
    return unflatten_values(lists.values, lists.offsets.to_numpy()[bounds])
