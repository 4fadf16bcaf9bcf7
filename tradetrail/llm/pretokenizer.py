"""Split text into pre-tokens for BPE, as configured in a `tokenizers` vocabulary file."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tradetrail.llm.arrays import flatten_bytes
from tradetrail.llm.words import is_space

# The split regex that the ByteLevel pre-tokenizer applies by default.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Steps that process each word independently of its context.
_WORD_LEVEL_STEPS = {
    "Sequence",
    "NFC",
    "NFD",
    "Lowercase",
    "Replace",
    "Split",
    "ByteLevel",
}

# End of the Latin blocks, whose characters are stable across Unicode versions.
_LATIN_END = 0x250

# Placeholder for a special token among a word's pre-tokens. This byte never occurs in UTF-8.
_SPECIAL_MARKER = 0xFF


def build_byte_decoder() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the offset of each space known to follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[2:] == 0x20) & ~is_space(data[1:-1])) + 2
    is_boundary[spaces] = True
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    ambiguous = spaces[data[spaces - 1] > 0x7F]
    is_boundary[ambiguous] = ~np.isin(data[ambiguous - 2], [0x80, 0x81, 0x9A, 0xC2])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Pretokenizer:
    """Applies a vocabulary file's special tokens, normaliser and pre-tokenizer to words.

    Words are delimited by `find_word_boundaries`. Calling the `tokenizers` pre-tokenizer is slow,
    so Latin words take a fast path that applies its regex directly. The fast path is enabled only
    if both give the same pre-tokens for a probe string covering every Latin character.
    """

    def __init__(self, tokenizer: Tokenizer, spec: dict):
        steps = _flatten_steps(spec["normalizer"]) + _flatten_steps(
            spec["pre_tokenizer"]
        )
        unsupported_options = ["single_word", "lstrip", "rstrip"] + [
            "normalized"
        ] * bool(spec["normalizer"])
        if not {"ByteLevel"} <= {
            step["type"] for step in steps
        } <= _WORD_LEVEL_STEPS or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError(
                "only byte-level vocabularies that work word by word are supported"
            )

        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._markers = [
            re.escape(text) for text in sorted(self.special, key=len, reverse=True)
        ]
        self._marker = re.compile(f"({'|'.join(self._markers) or '(?!)'})")
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._bytes = str.maketrans(build_byte_decoder())

        patterns = [
            step["pattern"].get("Regex") for step in steps if step["type"] == "Split"
        ]
        self._pattern = regex.compile(next(filter(None, patterns), BYTE_LEVEL_PATTERN))
        probe = "".join(
            f"a{c}{c}b {c}1 {c}  !{c}'s" for c in map(chr, range(_LATIN_END))
        )
        if self._split(probe) != [
            pretoken.encode() for pretoken in self._pattern.findall(probe)
        ]:
            self._pattern = None

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols of all words as a flat array, along with the word offsets.

        A symbol is `2 * byte`, plus 1 if it ends a pre-token. Special tokens use values from 256
        upwards in place of the byte.
        """
        non_latin_pattern = rf"[^\x00-\x{{{_LATIN_END - 1:x}}}]"
        fallback_pattern = (
            "|".join([non_latin_pattern, *self._markers]) if self._pattern else ""
        )
        fallback_mask = (
            pc.match_substring_regex(words, fallback_pattern).to_numpy(False).tolist()
        )
        special_codes = []
        normalise = self._normaliser.normalize_str if self._normaliser else str

        def split_with_tokenizer(word: str) -> list[bytes]:
            first, *rest = self._marker.split(word)
            pretokens = self._split(normalise(first))
            for special_token, segment in zip(rest[::2], rest[1::2]):
                special_codes.append(256 + list(self.special).index(special_token))
                pretokens += [
                    bytes([_SPECIAL_MARKER]),
                    *self._split(normalise(segment)),
                ]
            return pretokens

        split_words = (
            (
                split_with_tokenizer(word)
                if needs_fallback
                else self._pattern.findall(normalise(word))
            )
            for word, needs_fallback in zip(words.to_numpy(False), fallback_mask)
        )
        pretokens = pa.array(split_words, pa.list_(pa.binary()), size=len(words))
        data, offsets = flatten_bytes(pretokens.values)
        symbols = data.astype(np.uint16)
        symbols[data == _SPECIAL_MARKER] = special_codes
        symbols *= 2
        symbols[offsets[1:] - 1] += 1
        return symbols, offsets[pretokens.offsets.to_numpy()]

    def _split(self, text: str) -> list[bytes]:
        pretokens = self._splitter.pre_tokenize_str(text) if text else []
        return [
            pretoken.translate(self._bytes).encode("latin-1")
            for pretoken, _ in pretokens
        ]


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    children = step.get("normalizers") or step.get("pretokenizers") or []
    return [step, *(substep for child in children for substep in _flatten_steps(child))]
