"""Queries that run each operator on its full input table, given a session and a data directory."""

import hashlib
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.llm import (
    bpe,
    language_id,
    ngram_scoring,
    packing,
    simhash_dedup,
    toxicity,
)
from tradetrail.llm.arrays import unflatten_bytes, flatten_values, slice_by_bytes
from tradetrail.llm.columns import collapse_whitespace, is_held_out
from tradetrail.llm.embedding_dedup import find_near_duplicate_vectors
from tradetrail.llm.exact_dedup import HashIndex
from tradetrail.llm.substring_dedup import remove_repeated_passages

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(name: str, tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load a vocabulary file from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to batches and slots, using optimal length buckets."""
    n_tokens = bpe.count_tokens(F.col("text"), load_vocabulary(BYTE_VOCABULARY))
    return packing.plan_batches(read_table(spark, data_dir, "documents"), n_tokens)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its connected component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% holdout set from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.filter(~is_held_out()))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is retained."""
    docs = read_table(spark, data_dir, "documents")
    return HashIndex.build(docs.select("doc_id", "text")).verdicts()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(WORD_VOCABULARY)

    # A single UDF avoids sending ids to the JVM and needs one Python worker per task, not three.
    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = vocabulary.encode_batch(texts)
        ids, offsets = flatten_values(encoded)
        packed = unflatten_bytes(ids.astype("<u4").view("u1"), 4 * offsets)
        decoded = (
            text
            for chunk in slice_by_bytes(encoded)
            for text in vocabulary.decode_batch(chunk)
        )
        columns = [np.diff(offsets), _sha256(packed), _sha256(decoded)]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = bpe.apply_encoding_udf(round_trip, schema, F.col("text")).alias("digests")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", digests).select("doc_id", "digests.*")


def _sha256(values: Iterable[pa.Scalar]) -> list[str]:
    return [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed by substring deduplication and hash the retained text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.trim(collapse_whitespace(F.col("kept_text"))), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity from leave-one-out trigram counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return ngram_scoring.score_leave_one_out(docs).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% holdout set from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
