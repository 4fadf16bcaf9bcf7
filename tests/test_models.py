"""Tests that models are accurate on held-out data, reproducible and free of data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.builders import day, lake, trade
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tests.support.footnotes import UNSEEN_FOOTNOTES
from tradetrail import views
from tradetrail.frames import local_frame
from tradetrail.models import queries, sql
from tradetrail.models.amendment_risk import score_amendment_risk
from tradetrail.models.buying_outlook import forecast_buying
from tradetrail.models.filer_errors import score_filer_errors
from tradetrail.models.footnotes import classify_footnotes
from tradetrail.models.segments import PROFILE_CODES, segment_insiders
from tradetrail.models.training import ModelStore
from tradetrail.sources.tables import read_lake, read_table


@pytest.fixture
def store(workspace):
    return ModelStore(workspace.folder / "model")


def _roc_auc(scored_df, label_col, score_col):
    pdf = scored_df.select(label_col, score_col).dropna().toPandas()
    ranks = pdf[score_col].rank()
    num_positives = pdf[label_col].sum()
    u_statistic = ranks[pdf[label_col]].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(pdf) - num_positives)


def _assert_probabilities(scored_df, score_col):
    assert scored_df.where(~F.col(score_col).between(0, 1).eqNullSafe(True)).isEmpty()


def test_detects_filer_errors_on_held_out_trades(spark, large_dir, store):
    reviews_df = read_table(spark, large_dir, "price_reviews")
    scored_df = score_filer_errors(views.staged(spark, large_dir), reviews_df, store)
    assert_matches_sql(scored_df.drop("error_score"), large_dir, sql.REVIEWED_TRADES)
    _assert_probabilities(scored_df, "error_score")
    auc = _roc_auc(scored_df.where("is_held_out"), "is_error", "error_score")
    assert auc >= 0.93
    assert store.report()["held_out"]["roc_area"] == pytest.approx(auc, abs=1e-9)


def test_held_out_labels_do_not_leak_into_error_model(spark, sample_dir, store):
    scored_df = queries.filer_error_model(spark, sample_dir)
    reviews_df = read_table(spark, sample_dir, "price_reviews")
    train_reviews_df = reviews_df.join(
        scored_df.where("NOT is_held_out"), "accession_number", "left_semi"
    )
    rescored_df = score_filer_errors(
        views.staged(spark, sample_dir).repartition(5), train_reviews_df, store
    )
    assert collect_sorted_tuples(rescored_df.drop("is_error")) == collect_sorted_tuples(
        scored_df.drop("is_error")
    )


def test_predicts_amendments_on_held_out_filings(spark, large_dir):
    scored_df = queries.amendment_risk_model(spark, large_dir)
    assert_matches_sql(scored_df.drop("risk_score"), large_dir, sql.AMENDED_FILINGS)
    _assert_probabilities(scored_df, "risk_score")
    assert _roc_auc(scored_df.where("is_held_out"), "was_amended", "risk_score") > 0.7


def test_amendment_risk_ignores_duplicates_and_future_rows(spark, sample_dir, store):
    lake_df = read_lake(spark, sample_dir)
    before_cutoff = F.col("filed_date") < day("2026-01-15")
    as_of_df = score_amendment_risk(lake_df.union(lake_df).where(before_cutoff), store)
    current_df = score_amendment_risk(lake_df, store).where(before_cutoff)
    assert collect_sorted_tuples(as_of_df.drop("was_amended")) == collect_sorted_tuples(
        current_df.drop("was_amended")
    )


def test_buying_forecast_is_accurate_and_calibrated(spark, sample_dir):
    scored_df = queries.next_month_buying_model(spark, sample_dir)
    assert_matches_sql(scored_df.drop("buy_probability"), sample_dir, sql.BUYING_MONTHS)
    _assert_probabilities(scored_df, "buy_probability")
    assert _roc_auc(scored_df, "had_purchase", "buy_probability") >= 0.65
    bias = F.avg(F.col("buy_probability") - F.col("had_purchase").cast("int"))
    assert abs(scored_df.agg(bias).first()[0]) < 0.1


def test_target_month_does_not_leak_into_forecast(spark, sample_dir, store):
    lake_df = read_lake(spark, sample_dir)
    march = day("2026-03-01")
    truncated_df = lake_df.where(F.col("filed_date") < march).union(
        lake(spark, trade(on="2026-03-02"))
    )
    as_of_df, current_df = (
        forecast_buying(df, store).drop("had_purchase")
        for df in (truncated_df, lake_df)
    )
    assert collect_sorted_tuples(as_of_df) == collect_sorted_tuples(
        current_df.where(F.col("month_start") <= march)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.filer_error_model, sql.REVIEWED_TRADES),
        (queries.amendment_risk_model, sql.AMENDED_FILINGS),
        (queries.next_month_buying_model, sql.BUYING_MONTHS),
    ],
    ids=["errors", "amendments", "buying"],
)
def test_every_row_is_labelled_and_scored_on_edge_case_data(
    spark, tangled_dir, query, statement
):
    scored_df = query(spark, tangled_dir)
    assert_matches_sql(scored_df.drop(scored_df.columns[-1]), tangled_dir, statement)
    _assert_probabilities(scored_df, scored_df.columns[-1])


def test_segments_are_compact_deterministic_and_persisted(spark, sample_dir, workspace):
    table = workspace.table("segments")
    segmented_df = segment_insiders(
        views.load_clean_transactions(spark, sample_dir).repartition(3), table
    )
    assert_matches_sql(segmented_df.drop("segment"), sample_dir, sql.OWNER_PROFILES)
    assert collect_sorted_tuples(segmented_df) == collect_sorted_tuples(
        queries.insider_segments(spark, sample_dir)
    )

    owners_pdf = segmented_df.toPandas()
    segments_pdf = table.read().orderBy("segment").toPandas()
    points = owners_pdf[list(PROFILE_CODES)].to_numpy()
    centroids = segments_pdf[list(PROFILE_CODES)].to_numpy()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), owners_pdf["segment"]]
    assert list(segments_pdf["segment"]) == [0, 1, 2, 3, 4]
    assert list(segments_pdf["owners"]) == list(np.bincount(owners_pdf["segment"]))
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("codes", ["P", "PSG", "PSAMF"])
def test_one_segment_per_profile_when_few_are_distinct(spark, workspace, codes):
    rows = [
        trade(owner_cik=n, transaction_code=code) for n, code in enumerate(codes * 2)
    ]
    segmented_df = segment_insiders(lake(spark, *rows), workspace.table("segments"))
    assert collect_sorted_tuples(segmented_df.groupBy("segment").count()) == [
        (n, 2) for n in range(len(codes))
    ]


def test_classifies_footnotes_without_key_phrase(spark, store):
    # Synthetic footnotes. The second of each pair has no key phrase identifying its class.
    examples = {
        "average_price": (
            "Weighted average of lots dealt from $1 to $2.",
            "Lots dealt from $7.",
        ),
        "total_proceeds": (
            "Total proceeds received for the block.",
            "Proceeds for the block.",
        ),
        "foreign_currency": (
            "Stated in yen and converted in Tokyo.",
            "Converted in Tokyo.",
        ),
        "no_payment": ("No money changed hands; awarded free.", "Awarded free."),
        "other": ("Sold under a trading plan adopted in May.", "Zzz qqq."),
    }
    texts = [labelled for labelled, _ in examples.values()] * 10 + [
        unlabelled for _, unlabelled in examples.values()
    ]
    df = local_frame(
        spark, enumerate([*texts, None]), "document_id bigint, footnote_text string"
    )
    predictions = dict(
        collect_sorted_tuples(
            classify_footnotes(df, store), "footnote_text", "footnote_class"
        )
    )
    assert predictions == {
        text: label for label in examples for text in examples[label]
    } | {None: None}


def test_footnote_classifier_generalises_to_unseen_text(spark, workspace):
    store = ModelStore(workspace.folder / "model", reuse=True)
    schema = "footnote_text string"
    classify_footnotes(local_frame(spark, [], schema), store)
    expected = {
        text: label for label, texts in UNSEEN_FOOTNOTES.items() for text in texts
    }
    df = local_frame(spark, [[text] for text in expected], schema)
    predictions = dict(
        collect_sorted_tuples(
            classify_footnotes(df, store), "footnote_text", "footnote_class"
        )
    )
    misclassified = {
        text: label for text, label in predictions.items() if label != expected[text]
    }
    assert (
        len(expected) >= 30 and len(misclassified) <= len(expected) // 10
    ), misclassified
    assert set(misclassified.values()) <= {"other"}, misclassified
    assert store.report()["held_out"]["wordings"] > 0


def test_footnote_classes_correlate_with_null_or_zero_prices(spark, sample_dir):
    footnotes_df = queries.price_footnote_classes(spark, sample_dir)
    unpriced_rate = F.avg((F.zeroifnull("price_per_share") == 0).cast("int"))
    rate_by_class = dict(
        footnotes_df.groupBy("footnote_class").agg(unpriced_rate).collect()
    )
    assert rate_by_class["no_payment"] > 0.95 and rate_by_class["average_price"] < 0.1
