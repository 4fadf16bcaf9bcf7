"""Language identification with a small byte-level convolutional network.

The network embeds a fixed-length window of bytes, applies filters of several widths, max-pools each
filter and predicts the language with a softmax layer. Overlapping windows cover the whole text, and
their probabilities are averaged, weighted by the number of letter bytes in each.
"""

from __future__ import annotations

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.llm import adam
from tradetrail.llm.arrays import (
    sliced_batch_udf,
    flatten_bytes,
    lengths_to_offsets,
    owners,
    run_offsets,
)
from tradetrail.llm.columns import unpack_row_struct
from tradetrail.operators.groups import top_per_group

UNDETERMINED = "und"

WINDOW_BYTES = 64
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_PAD_ID = 256
_TRAINING_WINDOWS = 96
_NOISE_WINDOWS = 16
_SCORING_WINDOWS = 512
_LETTER_PATTERN = r"\p{L}"


class ByteNetwork:
    """Byte-level CNN classifier over `languages`. Weights are random until `fit` is called."""

    def __init__(
        self, languages: Sequence[str], filters_per_width: int = FILTERS_PER_WIDTH
    ):
        self.languages = list(languages)
        rng = np.random.default_rng(0)
        widths = np.repeat(FILTER_WIDTHS, filters_per_width)

        def init_weights(n_rows: int, n_columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (n_rows, n_columns)).astype(np.float32)

        # Each filter is a column of one matrix; narrow filters are zero-padded to the maximum width.
        self.in_width = (
            np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < widths
        )
        self.embedding = init_weights(_PAD_ID + 1, EMBEDDING_SIZE, 0.5)
        self.filters = init_weights(*self.in_width.shape, 0.2) * self.in_width
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = init_weights(len(widths), len(self.languages), 0.1)
        self.output_bias = np.zeros(len(self.languages), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), self.languages, *self.parameters())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> ByteNetwork:
        languages, *weights = np.load(io.BytesIO(content)).values()
        network = cls(languages.tolist(), weights[1].shape[1] // len(FILTER_WIDTHS))
        for parameter, values in zip(network.parameters(), weights, strict=True):
            parameter[...] = values
        return network

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return a view of the embedded convolution patches, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(
            embedded, len(self.filters), axis=1
        )
        return patches[:, ::EMBEDDING_SIZE].swapaxes(0, 1)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        first_patch, *other_patches = self._patches(windows)
        pooled = first_patch @ self.filters
        for patch in other_patches:
            np.maximum(pooled, patch @ self.filters, out=pooled)
        return self._head(pooled)[1]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return each parameter's gradient of the mean cross-entropy with the target probabilities."""
        patches = self._patches(windows).reshape(-1, len(self.filters))
        feature_maps = (patches @ self.filters).reshape(_STRIDE, len(windows), -1)
        max_idx = feature_maps.argmax(axis=0)[None]
        hidden, predicted = self._head(np.take_along_axis(feature_maps, max_idx, 0)[0])
        d_logits = ((predicted - targets) / len(targets)).astype(hidden.dtype)
        d_pooled = d_logits @ self.output.T * (hidden > 0)

        d_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(d_feature_maps, max_idx, d_pooled[None], 0)
        d_feature_maps = d_feature_maps.reshape(len(patches), -1)
        d_embedded = (d_feature_maps @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        byte_ids = (
            np.lib.stride_tricks.sliding_window_view(windows, _MAX_FILTER_WIDTH, 1)
            .swapaxes(0, 1)
            .ravel()
        )
        return [
            np.column_stack(
                [np.bincount(byte_ids, column, _PAD_ID + 1) for column in d_embedded.T]
            ),
            patches.T @ d_feature_maps * self.in_width,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int) -> None:
        """Train on class-balanced random windows, truncating some to mimic short texts.

        Noise windows with uniform targets train the network to report low confidence on encoded
        data and unknown scripts.
        """
        (data, offsets), rng = flatten_bytes(texts), np.random.default_rng(1)
        by_label = np.argsort(labels, stable=True)
        class_counts = np.bincount(labels)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_labels = rng.integers(len(class_counts), size=_TRAINING_WINDOWS)
            text_idx = by_label[
                lengths_to_offsets(class_counts)[batch_labels]
                + rng.integers(class_counts[batch_labels])
            ]
            length = rng.integers(8, 2 * WINDOW_BYTES, len(text_idx)).clip(
                max=WINDOW_BYTES
            )
            text_start = offsets[text_idx]
            text_end = offsets[text_idx + 1]
            start = rng.integers(
                text_start, np.maximum(text_end - length, text_start), endpoint=True
            )
            text_windows = _extract_windows(
                data, start, np.minimum(start + length, text_end)
            )
            noise_windows = _generate_noise_windows(rng)
            one_hot_targets = np.eye(len(class_counts))[batch_labels]
            uniform_targets = np.full(
                (len(noise_windows), len(class_counts)), 1 / len(class_counts)
            )
            return self.gradients(
                np.vstack([text_windows, noise_windows]),
                np.vstack([one_hot_targets, uniform_targets]),
            )

        adam.minimise(self.parameters(), compute_batch_gradients, steps, rate=0.02)

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and mean probability; nulls are undetermined."""
        data, offsets = flatten_bytes(texts)
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // _STRIDE))
        text_idx = owners(window_offsets)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - window_offsets[text_idx]) * _STRIDE
        )
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        for i in range(0, len(starts) if self.languages else 0, _SCORING_WINDOWS):
            batch_text_idx, batch_starts = (
                column[i : i + _SCORING_WINDOWS] for column in (text_idx, starts)
            )
            windows = _extract_windows(data, batch_starts, offsets[batch_text_idx + 1])
            weighted_probs = (
                self.probabilities(windows) * _letter_bytes(windows)[:, None]
            )
            run_starts = run_offsets(batch_text_idx)[:-1]
            votes[batch_text_idx[run_starts], 1:] += np.add.reduceat(
                weighted_probs, run_starts
            )
        language = pa.array([UNDETERMINED, *self.languages]).take(votes.argmax(axis=1))
        score = votes.max(axis=1) / votes.sum(axis=1).clip(min=1e-9)
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.intp(_PAD_ID)
    )


def _generate_noise_windows(rng: np.random.Generator) -> np.ndarray:
    """Generate windows of random bytes, each drawn from a random ASCII or non-ASCII alphabet."""
    byte_ranges = [(0x30, 0x7B), (0x80, 0xF5)] * (_NOISE_WINDOWS // 2)
    alphabets = [
        rng.integers(low, high, rng.integers(8, 64)) for low, high in byte_ranges
    ]
    return np.array(
        [rng.choice([*alphabet, 0x20], WINDOW_BYTES) for alphabet in alphabets]
    )


def _letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count each window's possible letter bytes, excluding its overlap with the next window."""
    may_be_letter = np.array(
        [*(byte > 0x7F or chr(byte).isalpha() for byte in range(256)), False]
    )
    return may_be_letter[windows[:, :_STRIDE]].sum(axis=1)


def train_language_model(
    labelled_df: DataFrame,
    per_language: int = 2000,
    max_texts: int = 50_000,
    excerpt_chars: int = 1024,
    steps: int = 500,
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> ByteNetwork:
    """Train a classifier on `text` and `lang`, skipping rows with no label or no letters.

    The training set is a hash-based sample of up to `per_language` texts per language and
    `max_texts` in total, each cut to `excerpt_chars` characters from a pseudo-random offset.
    Increase `steps` and `filters_per_width` when training on many languages.
    """
    text = F.col("text").cast("string")
    text_hash = F.xxhash64("text")
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))
    ).cast("int")
    excerpts_df = labelled_df.filter(
        F.col("lang").isNotNull() & text.rlike(_LETTER_PATTERN)
    ).select(
        F.col("lang").cast("string"),
        text_hash.alias("draw"),
        F.substring(text, start, excerpt_chars).alias("excerpt"),
    )
    # Duplicate texts hash to the same slot, so at most one copy per language is sampled.
    slotted_df = excerpts_df.withColumn("slot", F.pmod("draw", F.lit(per_language)))
    sampled_df = top_per_group(slotted_df, ["lang", "slot"], ["draw"], 1, "rank")
    sample = sampled_df.orderBy("slot", "lang").limit(max_texts).collect()
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    network = ByteNetwork(languages.tolist(), filters_per_width)
    if len(languages) > 1:
        network.fit(pa.array([row.excerpt for row in sample]), labels, steps)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 to every row, based only on its full text.

    Null texts and texts without letters get `UNDETERMINED` and a score of 0, as do all texts if the
    network has no languages. Ids are not used, so they may be null or duplicated.
    """
    text = F.col("text").cast("string")
    classify_udf = sliced_batch_udf(
        network.classify, "struct<lang_pred string, score double>"
    )
    prediction = classify_udf(F.when(text.rlike(_LETTER_PATTERN), text))
    predictions_df = docs.select(
        F.struct("*").alias("row"), prediction.alias("verdict")
    )
    return unpack_row_struct(
        predictions_df.select("row", "verdict.*"), "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    network: ByteNetwork,
    min_score: float,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows, unchanged, that score at least `min_score` for one of `languages` (default: any)."""
    predictions_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), network
    )
    language = F.col("lang_pred")
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    return unpack_row_struct(
        predictions_df.filter(is_allowed & (F.col("score") >= min_score))
    )
