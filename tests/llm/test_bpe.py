import json
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from tradetrail.llm import bpe
from tradetrail.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, load_vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \n\t'.1Aaes \u0085 　́Σé",
    "'ll",
    "</w>",
    "<|endoftext|>",
    "<|",
]


def vocabulary_file(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def both(request):
    return load_vocabulary(request.param), Tokenizer.from_file(
        str(vocabulary_file(request.param))
    )


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    actual_ids = vocabulary.encode_batch(pa.array(texts, pa.string()))
    assert actual_ids.to_pylist() == expected_ids
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert vocabulary.decode_batch(actual_ids).to_pylist() == expected_texts


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_long_fragments_and_edge_cases_match_reference(both):
    rng = random.Random(2)
    long_words = [
        "".join(rng.choices("aeinrst", k=n)) for n in (47, 48, 49, 300, 20_000)
    ]
    whitespace_texts = [
        f"a{chr(code)}  b{chr(code)} " for code in range(0x3100) if chr(code).isspace()
    ]
    assert_matches_reference_tokenizer(
        both,
        [
            *EDGE_CASE_TEXTS,
            *long_words,
            *whitespace_texts,
            "!" * 333,
            "ha" * 77,
            "a" * 33,
        ],
    )


def test_fragments_split_only_at_byte_pairs_absent_from_all_tokens():
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    assert vocabulary.fragments(pa.array(["nation"]))[1].tolist() == [0, 6]
    assert vocabulary.fragments(pa.array(["najqzon"]))[1].tolist() == [0, 3, 4, 7]


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference(both):
    vocabulary, reference = both
    decoded = vocabulary.decode_batch(
        pa.array([[64, 999_999, 158, None, 65], None, []])
    )
    assert decoded.to_pylist() == [reference.decode([64, 999_999, 158, 65]), "", ""]


def test_byte_vocabulary_round_trip_is_lossless_in_spark(docs, no_docs, rows):
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    text = F.col("text")
    ids = bpe.encode(text, vocabulary)
    columns = [
        bpe.decode(ids, vocabulary),
        F.size(ids) == bpe.count_tokens(text, vocabulary),
    ]
    assert Counter(docs.select(columns).collect()) == Counter(
        (t or "", True) for _, t in rows
    )
    assert no_docs.select(columns).collect() == []


def test_invalid_utf8_bytes_are_replaced(spark):
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    corrupted = F.lit(b"made \xff up").cast("string")
    decoded_df = spark.range(1).select(
        bpe.decode(bpe.encode(corrupted, vocabulary), vocabulary)
    )
    assert decoded_df.first()[0] == "made \ufffd up"


def test_rejects_vocabulary_with_unsupported_normalizer(tmp_path):
    spec = json.loads(vocabulary_file(WORD_VOCABULARY).read_text())
    spec["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        load_vocabulary("other.json", str(tmp_path))
