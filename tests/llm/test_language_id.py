import base64
import random

import numpy as np
import pytest

from tests.llm.corpus import documents
from tradetrail.frames import local_frame
from tradetrail.llm import language_id

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne ta ri", "bb": "sch ung ter ka ein", "cc": "ка но ri"}


def generate_text(language, n_words, rng):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def train_model(spark, labelled):
    train_df = local_frame(spark, labelled, "text string, lang string")
    return language_id.train_language_model(train_df, steps=150)


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(1)
    labelled = [
        (generate_text(language, 40, rng), language)
        for language in list(SYLLABLES) * 20
    ]
    return train_model(
        spark, [*labelled, labelled[0], (None, "dd"), ("123", "ee"), ("kalo", None)]
    )


def test_gradients_match_finite_differences():
    network = language_id.ByteNetwork(["a", "b", "c"], 2)
    rng = np.random.default_rng(0)
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(float))
    windows = rng.integers(257, size=(5, language_id.WINDOW_BYTES))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    gradients = network.gradients(windows, np.eye(3)[labels])
    for parameter, gradient in zip(network.parameters(), gradients):
        delta = 1e-7 * rng.normal(size=parameter.shape)
        delta *= network.in_width if parameter is network.filters else 1
        base_loss = compute_loss()
        parameter += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_unseen_documents_are_classified_using_full_text(spark, network):
    rng = random.Random(2)
    texts = [generate_text(language, 8, rng) for language in list(SYLLABLES) * 10]
    texts.append(f"{generate_text('aa', 1000, rng)} {generate_text('bb', 3000, rng)}")
    predictions_df = language_id.identify_languages(
        documents(spark, enumerate(texts)), network
    )
    *monolingual_rows, mixed_row = predictions_df.orderBy("doc_id").collect()
    assert network.languages == list(SYLLABLES)
    assert [row.lang_pred for row in monolingual_rows] == list(SYLLABLES) * 10
    assert mixed_row.lang_pred == "bb" and 0.7 < mixed_row.score < 0.9


def test_unknown_scripts_and_encoded_data_have_low_confidence(spark, network):
    encoded = base64.b64encode(random.Random(5).randbytes(600)).decode()
    docs = documents(spark, enumerate([encoded, "これは作り物の文章です。" * 20]))
    assert (
        max(
            row.score for row in language_id.identify_languages(docs, network).collect()
        )
        < 0.5
    )


def test_network_serialization_round_trip(network):
    restored = language_id.ByteNetwork.from_bytes(network.to_bytes())
    assert restored.languages == network.languages
    assert all(map(np.array_equal, restored.parameters(), network.parameters()))


def test_duplicates_do_not_skew_training_sample(spark):
    rng = random.Random(4)
    labelled = [
        (generate_text(language, 40, rng), language) for language in ["aa", "bb"] * 6
    ]

    def train_weights(rows):
        train_df = local_frame(spark, rows, "text string, lang string")
        return language_id.train_language_model(
            train_df, per_language=4, steps=2
        ).parameters()

    assert all(
        map(np.array_equal, train_weights(labelled), train_weights(labelled * 9))
    )


def test_only_texts_without_letters_are_undetermined(docs, no_docs, rows, network):
    predictions = language_id.identify_languages(docs, network).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES) == has_letter == (0 < row.score <= 1)
        assert has_letter or (row.lang_pred, row.score) == ("und", 0.0)
    assert language_id.identify_languages(no_docs, network).collect() == []


def test_language_filter_returns_matching_rows_unchanged(spark, network):
    rng = random.Random(3)
    mixed_text = " ".join(
        generate_text(language, 300, rng)[:600]
        for language in ("aa", "bb", "aa", "bb", "cc")
    )
    docs = documents(
        spark,
        enumerate(
            [
                generate_text("aa", 30, rng),
                generate_text("bb", 30, rng),
                mixed_text,
                "42",
            ]
        ),
    )
    assert (
        language_id.filter_by_language(docs, network, 0.5).collect()
        == docs.collect()[:2]
    )
    assert (
        language_id.filter_by_language(docs, network, 0.5, ["bb"]).collect()
        == docs.collect()[1:2]
    )


@pytest.mark.parametrize(
    "labelled, verdict", [([], ("und", 0.0)), ([("kalo", "aa")], ("aa", 1.0))]
)
def test_training_with_zero_or_one_language(spark, labelled, verdict):
    network = train_model(spark, labelled)
    predictions_df = language_id.identify_languages(
        documents(spark, [(1, "text")]), network
    )
    assert predictions_df.select("lang_pred", "score").collect() == [verdict]
