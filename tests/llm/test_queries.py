"""Validate queries on the sample tables against SQL, the reference tokenizer and held-out labels."""

import hashlib
import os
import struct

import duckdb
import pytest
from tokenizers import Tokenizer

from tests.support.compare import assert_rows
from tradetrail.llm import queries, sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, sql.EXACT_DUPLICATES),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.backoff_scores, sql.BACKOFF_SCORES),
    ],
    ids=["exact duplicates", "repeated passages", "backoff scores"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").to_view("documents")
        result = conn.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    actual_df = query(spark, sample_dir)
    assert actual_df.columns == list(expected[0])
    assert_rows(actual_df, expected)


def tokenize_with_reference(spark, data_dir, vocabulary_name):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary_name)
    )
    docs = queries.read_table(spark, data_dir, "documents").collect()
    encoded = reference.encode_batch(
        [doc.text or "" for doc in docs], add_special_tokens=False
    )
    return reference, {doc.doc_id: tokens.ids for doc, tokens in zip(docs, encoded)}


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    reference, tokens = tokenize_with_reference(
        spark, small_dir, queries.WORD_VOCABULARY
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                reference.decode(ids, False).encode()
            ).hexdigest(),
        }
        for doc_id, ids in tokens.items()
    ]
    assert_rows(queries.token_digests(spark, small_dir), expected)


def test_batches_include_all_tokens_with_low_padding_overhead(spark, small_dir):
    _, tokens = tokenize_with_reference(spark, small_dir, queries.BYTE_VOCABULARY)
    plan_df = queries.length_bucket_batches(spark, small_dir)
    totals = plan_df.groupBy("doc_id").sum("n_tokens", "padding").collect()
    assert {doc_id: n for doc_id, n, _ in totals} == {
        i: len(ids) for i, ids in tokens.items()
    }
    assert sum(padding for *_, padding in totals) < 0.08 * sum(
        map(len, tokens.values())
    )


def test_language_accuracy_on_held_out_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    n_total, n_correct = held_out_df.selectExpr(
        "count(*)", "count_if(lang = lang_pred)"
    ).first()
    assert n_total > 150 and n_correct >= 0.97 * n_total


def test_toxicity_precision_and_accuracy_on_held_out_data(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, sample_dir)
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    flagged_labels = [row.toxic for row in rows if row.predicted]
    assert len(flagged_labels) >= 3 and all(flagged_labels)
    assert sum(row.predicted == row.toxic for row in rows) >= 0.9 * len(rows)
