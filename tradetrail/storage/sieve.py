"""A Bloom filter over a large key set that drops nearly all non-matching rows before a shuffle.

The filter is stored as a DataFrame: each key sets a few bits of one 64-bit word. There are no
false negatives, and the exact join that follows removes the few false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows to broadcast. At four keys per word, the false positive rate is about 1%.
WORDS = 1 << 20
BITS_PER_KEY = 3


def _hash_to_word_and_mask(key: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Hash the key columns to a word index and a bit mask.

    Equal numbers of different types hash differently, so both sides are cast to the key's types.
    """
    digest = F.xxhash64(*(F.col(name).try_cast(dtype) for name, dtype in key))
    offsets = (
        F.shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    )
    return F.pmod(F.shiftright(digest, 6 * BITS_PER_KEY), WORDS), reduce(
        Column.bitwiseOR, bits
    )


@dataclass(frozen=True)
class BloomFilter:
    words: DataFrame
    is_marked: Column

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        word_index, mask = _hash_to_word_and_mask(keys.dtypes)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return cls(F.broadcast(words), might_contain)

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that might match a key, including false positives."""
        return rows.join(self.words, self.is_marked, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows that the filter rejects, which definitely match no key."""
        return rows.join(self.words, self.is_marked, "left_anti")
