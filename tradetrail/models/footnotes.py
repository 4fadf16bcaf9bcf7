"""Classify price footnotes, which explain many missing and implausible prices.

There are no labelled footnotes, so the model is weakly supervised. It trains on seed examples and
on footnotes that match keyphrases of exactly one class. Naive Bayes weights each term
independently, so it also generalises to paraphrases that lack the keyphrase. Low-confidence
predictions fall back to 'other'.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.frames import local_frame
from tradetrail.functions.text import null_to_empty
from tradetrail.models import footnote_language as language
from tradetrail.models.training import (
    SCORE_DECIMALS,
    ModelStore,
    repartition_deterministically,
)
from tradetrail.storage.folders import Record
from tradetrail.storage.scratch import materialize

CLASSES = list(language.SEED_EXAMPLES)

# A footnote is classified as 'other' unless some class reaches this probability.
MIN_CONFIDENCE = 0.5

# Additive smoothing, as a fraction of each class's examples, to limit the influence of rare terms.
SMOOTHING = 0.1

# Total weight of a class's weakly labelled footnotes, relative to 1 for its seed examples. Filers
# reuse a few templates heavily, and their boilerplate would otherwise dominate the class.
NOTES_WEIGHT = 0.25

# One in this many distinct texts is held out to evaluate a separately trained model.
HOLDOUT_MODULUS = 5


def _normalize_text(text: Column) -> Column:
    """Return single-spaced lower-case words, mapping numbers and synonyms to canonical tokens."""
    masked = F.regexp_replace(
        F.lower(null_to_empty(text)), r"[0-9][0-9.,]*", " number "
    )
    expanded = F.regexp_replace(masked, r"n['’]t\b", " not")
    normalized = F.trim(F.regexp_replace(expanded, r"\P{L}+", " "))
    for token, pattern in (
        language.SYNONYM_PATTERNS | {"not": language.NEGATIONS}
    ).items():
        normalized = F.regexp_replace(normalized, rf"\b(?:{pattern})\b", token)
    return normalized


def _with_terms(df: DataFrame) -> DataFrame:
    """Add unigram and bigram `terms`, dropping stop words and marking two words after each 'not'."""
    english_stop_words = set(StopWordsRemover.loadDefaultStopWords("english")) - {"not"}
    stop_words = sorted({*english_stop_words, *language.STOP_WORDS, ""})
    words, marked = F.col("words"), F.col("marked")

    def mark_negation(word: Column, i: Column) -> Column:
        is_negated = (F.get(words, i - 1) == "not") | (F.get(words, i - 2) == "not")
        return F.when(is_negated, F.concat(F.lit("not_"), word)).otherwise(word)

    bigrams = F.transform(
        marked, lambda word, i: F.concat_ws(" ", word, F.get(marked, i + 1))
    )
    return (
        df.withColumn(
            "words",
            F.filter(F.split("wording", " "), lambda word: ~word.isin(*stop_words)),
        )
        .withColumn("marked", F.transform(words, mark_negation))
        .withColumn("terms", F.array_remove(F.array_union(marked, bigrams), "not"))
    )


def _create_labelled_df(
    spark: SparkSession, texts: dict[str, tuple[str, ...]]
) -> DataFrame:
    rows = [
        (text, float(CLASSES.index(name))) for name in texts for text in texts[name]
    ]
    labelled = local_frame(spark, rows, "wording string, label double")
    return labelled.withColumn("wording", _normalize_text(F.col("wording")))


def _build_training_examples(footnotes: DataFrame) -> DataFrame:
    """Union the seed examples with distinct texts that match keyphrases of exactly one class."""
    spark = footnotes.sparkSession
    matches = [
        F.when(
            F.col("wording").rlike(rf"(?<!\bnot (?:\w{{1,3}} )?)\b{phrase}\b"), label
        )
        for phrase, label in _create_labelled_df(
            spark, language.CLASS_KEYPHRASES
        ).collect()
    ]
    label = F.when(F.least(*matches) == F.greatest(*matches), F.least(*matches))
    weak_labels = (
        footnotes.select("wording")
        .distinct()
        .select("wording", label.alias("label"), F.lit(True))
    )
    seed_examples = _create_labelled_df(spark, language.SEED_EXAMPLES).withColumn(
        "is_note", F.lit(False)
    )
    return materialize(seed_examples.union(weak_labels.dropna()))


def _fit(examples: DataFrame) -> PipelineModel:
    """Fit weighted Naive Bayes. Feature hashing avoids collecting an unbounded vocabulary."""
    group_cols = ["label", "is_note"]
    weight = F.when(F.col("is_note"), NOTES_WEIGHT).otherwise(1.0) / F.col("count")
    weighted = examples.join(
        materialize(examples.groupBy(*group_cols).count()), group_cols
    )
    stages = [
        HashingTF(inputCol="terms", outputCol="features", binary=True),
        NaiveBayes(weightCol="weight", smoothing=SMOOTHING),
    ]
    ordered = repartition_deterministically(
        weighted.withColumn("weight", weight), ["wording", *group_cols]
    )
    return Pipeline(stages=stages).fit(_with_terms(ordered))


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    confidence = F.round(F.array_max(vector_to_array("probability")), SCORE_DECIMALS)
    top_class = F.get(F.lit(CLASSES), F.col("prediction").cast("int"))
    footnote_class = F.when(confidence >= MIN_CONFIDENCE, top_class).otherwise("other")
    predictions = model.transform(_with_terms(df))
    return predictions.withColumns(
        {"footnote_class": footnote_class, "confidence": confidence}
    )


def _evaluate_holdout(examples: DataFrame) -> Record:
    """Fit a model on the training split and measure its agreement with the holdout labels."""
    is_held_out = F.pmod(F.xxhash64("wording"), HOLDOUT_MODULUS) == 0
    predictions = _predict(
        _fit(examples.filter(~is_held_out)), examples.filter(is_held_out)
    )
    is_correct = F.col("footnote_class") == F.get(
        F.lit(CLASSES), F.col("label").cast("int")
    )
    num_texts, agreement = predictions.agg(
        F.count("*"), F.avg(is_correct.cast("int"))
    ).first()
    return {"wordings": num_texts, "agreement": agreement}


def classify_footnotes(prices: DataFrame, store: ModelStore) -> DataFrame:
    """Add `footnote_class` and the model's `confidence` to each footnoted price.

    Both are null where the cited footnote doesn't exist or is empty.
    """
    footnotes = materialize(
        prices.withColumn("wording", _normalize_text(F.col("footnote_text")))
    )
    report = {"held_out": store.report().get("held_out")}

    def train() -> PipelineModel:
        examples = _build_training_examples(footnotes)
        report["held_out"] = _evaluate_holdout(examples)
        return _fit(examples)

    path = store.saved(train)
    store.publish(path, classes=CLASSES, **report)
    has_text = F.col("footnote_text").isNotNull()
    prediction_cols = (
        F.when(has_text, F.col(c)).alias(c) for c in ("footnote_class", "confidence")
    )
    return _predict(PipelineModel.load(path), footnotes).select(
        *prices.columns, *prediction_cols
    )
