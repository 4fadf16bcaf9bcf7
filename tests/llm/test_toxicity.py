import random

import pytest

from tests.llm.corpus import LONG_TEXT, documents, random_text
from tradetrail.frames import local_frame
from tradetrail.llm.toxicity import score_toxicity, train_toxicity_model

LABELS = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and biased labels that mark mentions of two identity groups as toxic."""
    rng = random.Random(1)
    templates = [
        ("You are an idiot.", 1),
        ("What a moron!", 1),
        ("Just go away now.", 1),
    ]
    templates += [("That gay neighbour again.", 1), ("Those muslims again.", 1)]
    templates += [
        ("You are a friend.", 0),
        ("What a day!", 0),
        ("Just go home now.", 0),
    ] * 2
    templates += [
        ("That neighbour is away again.", 0),
        ("Those again, an hour.", 0),
    ] * 2
    rows = [(f"{random_text(rng, 6)}. {text}", toxic) for text, toxic in templates * 25]
    edge_cases = [(None, "x"), (0, None), (-1, "y")]
    docs = documents(spark, [*enumerate(text for text, _ in rows), *edge_cases])
    labels = [
        *enumerate(toxic for _, toxic in rows),
        (1, 1),
        (None, 1),
        (-1, None),
        (-2, 0),
    ]
    return docs, local_frame(spark, labels, LABELS)


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def score_texts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [row.score for row in scored_df.collect()]


def test_fairness_penalty_prevents_false_positives_on_identity_terms(
    spark, biased, model
):
    neutral = ["My gay friend sings.", "Many Muslims live here."]
    assert (
        min(score_texts(spark, train_toxicity_model(*biased, fairness=0), neutral))
        > 0.5
    )
    gay_score, muslim_score, straight_score = score_texts(
        spark, model, [*neutral, "My straight friend sings."]
    )
    assert max(gay_score, muslim_score) < 0.5 and gay_score == pytest.approx(
        straight_score, abs=0.1
    )


def test_detects_abuse_regardless_of_case_and_position(spark, model):
    abusive = ["IDIOT!", "A gay “moron”", "Oh, go away", f"{LONG_TEXT} an idiot"]
    harmless = ["Let us go", "It is far away", "Idiomatic", LONG_TEXT]
    assert [s >= 0.5 for s in score_texts(spark, model, abusive + harmless)] == [
        True
    ] * 4 + [False] * 4


def test_scores_edge_case_rows(docs, no_docs, rows, model):
    scored_rows = score_toxicity(docs, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scored_rows
    )
    assert score_toxicity(no_docs, model).collect() == []


def test_training_without_labels_or_with_one_class(spark, docs, rows):
    unlabelled_model = train_toxicity_model(docs, local_frame(spark, [], LABELS))
    assert score_texts(spark, unlabelled_model, ["idiot", None]) == pytest.approx(
        [0.25, 0.25]
    )
    negative_labels_df = local_frame(spark, [(doc_id, 0) for doc_id, _ in rows], LABELS)
    assert (
        score_texts(spark, train_toxicity_model(docs, negative_labels_df), ["idiot"])[0]
        < 0.05
    )
