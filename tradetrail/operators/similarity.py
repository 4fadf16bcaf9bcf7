"""An exact similarity self-join on short texts, without comparing all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.operators.groups import salted_join
from tradetrail.storage.scratch import materialize

# Above this trigram count, enumerating a text's trigram pairs is too expensive.
LONG_TEXT = 64


def trigrams(text: Column) -> Column:
    """Return the distinct three-character substrings of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...)).")))


def _find_shared_trigrams(texts: DataFrame, block: str) -> DataFrame:
    """Return each text's trigram count (`size`) and trigrams `shared` in its block, rarest first."""
    grams = texts.withColumn("grams", trigrams(F.col("text"))).withColumn(
        "size", F.size("grams")
    )
    grams = grams.select(block, "text", "size", F.explode("grams").alias("gram"))
    doc_frequencies = grams.groupBy(block, "gram").count().filter(F.col("count") > 1)
    return (
        salted_join(grams, doc_frequencies, [block, "gram"], ["text"], salts=2)
        .groupBy(block, "text", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias(
                "shared"
            )
        )
    )


def _build_prefix_signatures(
    texts: DataFrame, block: str, threshold: Fraction
) -> DataFrame:
    """Generate a `signature` for each possible prefix of a text's overlap with a similar text.

    A signature hashes the first two shared trigrams, or just the first for very long or very short
    texts. `most_shared` is an upper bound on the size of an overlap with that prefix.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    size = F.col("size")
    min_overlap = F.ceil(size * numer / denom)
    prefix = F.slice(
        "shared", 1, F.greatest(F.size("shared") - min_overlap + 2, F.lit(0))
    )
    first_pos = F.col("first")
    second_pos = F.col("second")
    is_pair = (first_pos < second_pos) & (size <= LONG_TEXT)
    is_single = (first_pos == second_pos) & (
        (min_overlap == 1) | (size * denom > LONG_TEXT * numer)
    )
    max_overlap = F.col("shared_count") - second_pos + is_pair.cast("int")
    return (
        _find_shared_trigrams(texts, block)
        .withColumns({"leading": prefix, "shared_count": F.size("shared")})
        .select("*", F.posexplode("leading").alias("first", "first_gram"))
        .select("*", F.posexplode("leading").alias("second", "second_gram"))
        .filter((is_pair | is_single) & (max_overlap >= min_overlap))
        .withColumn("signature", F.xxhash64("first_gram", "second_gram"))
        .select(block, "signature", "text", size, max_overlap.alias("most_shared"))
    )


def find_similar_texts(texts: DataFrame, block: str, threshold: Fraction) -> DataFrame:
    """Return pairs `text_a` < `text_b` per block with trigram Jaccard `similarity` >= `threshold`.

    `texts` must be unique on the blocking key `block` and `text`. Uses two-token prefix filtering
    (Wang, Li and Feng, 2012): with trigrams sorted rarest first, similar texts must share two of
    their first few. Few dissimilar texts do, even in a very large block. The filter has no false
    negatives, and every candidate pair is verified.
    """
    signatures = materialize(_build_prefix_signatures(texts, block, threshold))
    join_key = [block, "signature"]
    left = signatures.toDF(*join_key, "text_a", "size_a", "most_a")
    right = signatures.toDF(*join_key, "text_b", "size_b", "most_b")

    def jaccard(overlap: Column) -> Column:
        return overlap / (F.col("size_a") + F.col("size_b") - overlap)

    text_a, text_b = F.col("text_a"), F.col("text_b")
    overlap = F.size(F.array_intersect(trigrams(text_a), trigrams(text_b)))
    return (
        left.join(right, join_key)
        .filter(
            (text_a < text_b)
            & (jaccard(F.least("most_a", "most_b")) >= float(threshold))
        )
        .groupBy(block, text_a, text_b)
        .agg(F.max("size_a").alias("size_a"), F.max("size_b").alias("size_b"))
        .select(block, text_a, text_b, jaccard(overlap).alias("similarity"))
        .filter(F.col("similarity") >= float(threshold))
    )
