"""From raw documents to training batches: filter by language, deduplicate three ways, and pack.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema. See each operator's documentation for how it
handles null, empty, duplicate and very long rows. Empty input produces empty output.

    python corpus_pipeline.py <directory with documents.parquet> <new output directory>
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.llm import (
    bpe,
    exact_dedup,
    language_id,
    packing,
    simhash_dedup,
    substring_dedup,
)
from tradetrail.llm.columns import unpack_row_struct
from tradetrail.llm.queries import BYTE_VOCABULARY, load_vocabulary, read_table
from tradetrail.session import get_spark_session
from tradetrail.storage.scratch import ScratchSpace, cleanup_scratch_folders

# Below 0.5 so that a document still passes when half of it is quotations in another language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages labelled in `lang`.

    If `lang` is null in every row, there is no training data, so only the letter check applies.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        model = language_id.ByteNetwork(["any"])
    return language_id.filter_by_language(docs, model, MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the first document in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the first document in each group."""
    return simhash_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, and drop any document that loses all its words.

    `n_chars` is recomputed for modified documents. All other rows pass through unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = substring_dedup.remove_repeated_passages(nested_df)
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    original_row = F.col("row").withField("text", F.col("text"))
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(original_row)
    return unpack_row_struct(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
            row.alias("row")
        )
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return one row per sequence with its token IDs, batch and slot."""
    return packing.pack_tokens(
        docs, bpe.encode(F.col("text"), load_vocabulary(BYTE_VOCABULARY))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    The shared scratch directory holds only the current stage's input, temporary tables and output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        current_scratch = ScratchSpace(spark)
        with previous_scratch:
            docs = current_scratch.save_step(partial(stage, spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder to write the packed sequences to")
    args = parser.parse_args()
    spark = get_spark_session()
    try:
        run(spark, args.input).write.parquet(args.output)
    finally:
        cleanup_scratch_folders(spark)


if __name__ == "__main__":
    main()
