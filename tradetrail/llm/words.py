"""Vectorised tokenisation of text batches into word byte ranges and 64-bit hashes."""

import numpy as np
import pyarrow as pa
import xxhash

from tradetrail.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    owners,
)

# Words up to this many bytes use vectorised hashing in 8-byte chunks; longer ones use a loop.
SHORT_WORD_LENGTH = 48


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(left * 0x9E3779B97F4A7C15 + right)


class Words:
    """A batch of texts split into words on ASCII whitespace, indexed across the batch.

    Text `t` has the words in `[offsets[t], offsets[t + 1])`; `text_of` maps each word to its text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self._data, self._text_offsets = flatten_bytes(texts)
        is_word_byte = ~is_space(self._data)
        is_mid_word = np.zeros(len(is_word_byte) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_mid_word[self._text_offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, self._text_offsets)
        self.text_of = owners(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_of, values, len(self.offsets) - 1)

    def hashes(self) -> np.ndarray:
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=(1,))
        byte_masks = np.array([256**count - 1 for count in range(9)], np.uint64)
        lengths = self._ends - self._starts
        hashes = mix64(lengths.astype(np.uint64))
        pending = slice(None)
        for offset in range(0, SHORT_WORD_LENGTH, 8):
            chunks = uint64_view[self._starts[pending] + offset]
            chunks &= byte_masks.take(lengths[pending] - offset, mode="clip")
            hashes[pending] = combine(hashes[pending], chunks)
            pending = np.flatnonzero(lengths > offset + 8)
        for i in pending:
            hashes[i] = xxhash.xxh64_intdigest(
                self._data[self._starts[i] : self._ends[i]]
            )
        return hashes

    def without(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the texts with the sorted word ranges and their trailing whitespace removed."""
        next_start = np.append(self._starts, len(self._data))[stop]
        byte_starts = self._starts[start]
        byte_ends = np.minimum(next_start, self._text_offsets[self.text_of[start] + 1])
        bounds = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(self._data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        bytes_removed = lengths_to_offsets(byte_ends - byte_starts)[
            np.searchsorted(byte_starts, self._text_offsets)
        ]
        filtered = unflatten_bytes(
            self._data[keep_mask], self._text_offsets - bytes_removed
        )
        return filtered.cast(pa.binary()).view(pa.string())
