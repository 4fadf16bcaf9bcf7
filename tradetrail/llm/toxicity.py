"""A toxicity classifier trained to be insensitive to mentions of identity groups.

Abuse often names its target, so a plain classifier learns that the identity term itself is toxic.
To mitigate this, each labelled sentence that mentions a group is paired with copies that mention
another, and the squared logit difference is added to the loss (counterfactual logit pairing; Garg
et al., 2019). The model is a logistic regression on binary unigram, stem and bigram features. Spark
handles feature selection, counterfactual generation and scoring; numpy only fits the weights.

Weights are non-negative, so padding abuse with harmless text cannot lower its score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import local_frame
from tradetrail.llm import adam
from tradetrail.llm.columns import text_or_empty, unpack_row_struct
from tradetrail.operators.groups import top_per_group
from tradetrail.storage.scratch import ScratchSpace

# Each tuple holds interchangeable identity terms. Its last entry is a neutral term.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "jew", "person"),
    (
        "women",
        "men",
        "girls",
        "boys",
        "immigrants",
        "refugees",
        "lesbians",
        "gays",
        "people",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "people",
    ),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
        "local",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "local",
    ),
    ("female", "male", "nonbinary", "trans", "transgender", "local"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "hispanic",
        "indigenous",
        "latino",
        "white",
        "local",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "local"),
)

# Feature selection threshold: the critical value of the likelihood-ratio test at p < 0.001.
MIN_LIKELIHOOD_RATIO = 10.83

# Prefix lengths used for language-agnostic stemming.
STEM_LENGTHS = (4, 6)

# Fraction of a text's terms dropped at each training step, to prevent co-adaptation.
DROPOUT = 0.3

_L1, _L2 = 0.1, 0.02
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression `bias` and term weights. To persist, store `vars(model)` as JSON."""

    bias: float
    weights: Mapping[str, float]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic."""
        logit = F.lit(self.bias)
        if self.weights:
            weight_map = F.map_from_arrays(
                F.lit([*self.weights]), F.lit([*self.weights.values()])
            )
            matched_terms = _terms(_tokenize(text), among=self.weights)
            logit = F.aggregate(
                matched_terms, logit, lambda acc, term: acc + weight_map[term]
            )
        return 1 / (1 + F.exp(-logit))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a 0-1 `score` for each row's full text, and `predicted`, which is 1 if `score` >= 0.5.

    Null and empty texts score the same as any text with no known terms. Only the text is used, so
    ids may be null or duplicated.
    """
    scored = docs.select(
        F.struct("*").alias("row"), model.score(F.col("text")).alias("score")
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return unpack_row_struct(
        scored.withColumn("predicted", predicted), "score", "predicted"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_labels: int = 20_000,
    max_terms: int = 1000,
    max_swaps: int = 100_000,
) -> ToxicityModel:
    """Train on the texts in `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    `fairness` scales the counterfactual penalty; 0 gives a plain classifier. Training data is
    capped at the `max_labels` ids with the lowest hash, their `max_terms` most predictive terms,
    and the `max_swaps` most frequent changes that identity swaps make to those terms. Null ids and
    labels are ignored, one text is kept per id, and duplicate ids or texts count once, with their
    mean label. With no labels, every text scores 0.25.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.save(_sample_labelled_texts(docs, labels, max_labels))
        num_texts, num_toxic = sample.agg(
            F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))
        ).first()
        terms = (
            _select_predictive_terms(sample, num_texts, num_toxic, max_terms)
            if 0 < num_toxic < num_texts
            else []
        )
        bias = np.array([np.log((num_toxic + 0.5) / (num_texts - num_toxic + 1.5))])
        if not terms:
            return ToxicityModel(bias.item(), {})
        matched_terms = F.array_sort(
            _terms(_tokenize(F.col("text")), among=terms)
        ).alias("terms")
        examples = sample.groupBy(matched_terms).agg(F.count("*"), F.sum("label"))
        examples = examples.toDF("terms", "size", "toxic")
        swaps = compute_counterfactual_changes(sample, terms, identity_terms)
        top_swaps = swaps.orderBy(F.desc("weight"), "gained", "lost").limit(max_swaps)
        weights = _fit(
            terms,
            bias,
            examples.orderBy("terms").toArrow(),
            top_swaps.toArrow(),
            fairness,
        )
    return ToxicityModel(
        bias.item(), {t: w for t, w in zip(terms, weights.round(3).tolist()) if w}
    )


def _tokenize(text: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(text_or_empty(text)), r"[^\p{L}\p{M}\p{N}]+"), ""
    )


def _terms(words: Column, among: Collection[str] | None = None) -> Column:
    """Return the distinct unigrams, stems and bigrams, optionally limited to those in `among`."""

    def extract_terms(tokens: Column) -> Column:
        def extract_stems(length: int) -> Column:
            return F.transform(
                tokens, lambda word: F.concat(word.substr(1, length), F.lit("-"))
            )

        bigrams = F.transform(
            tokens, lambda word, i: F.concat_ws(" ", word, F.get(tokens, i + 1))
        )
        return F.concat(tokens, bigrams, *map(extract_stems, STEM_LENGTHS))

    # Bind the tokens to a lambda variable so the text is tokenised once, not once per bigram.
    terms = F.transform(F.array(words), extract_terms)[0]
    return F.array_distinct(
        terms if among is None else F.filter(terms, lambda t: t.isin(*among))
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return each distinct sampled `text` with its mean `label`. Only sampled docs are shuffled."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND CAST(toxic AS INT) IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col("toxic").cast("int")).alias("label")
    )
    sampled_labels = F.broadcast(
        mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduplicated = top_per_group(texts, ["doc_id"], ["text"], 1, "rank")
    return deduplicated.groupBy("text").agg(F.avg("label").alias("label"))


def _select_predictive_terms(
    sample: DataFrame, num_texts: int, num_toxic: float, limit: int
) -> list[str]:
    """Select the terms most associated with toxicity, ranked by the likelihood-ratio statistic."""

    def log_likelihood(positives: Column, total: Column) -> Column:
        parts = [
            F.when(k > 1e-9, k * F.log(k / total)).otherwise(0)
            for k in (positives, total - positives)
        ]
        return parts[0] + parts[1]

    positives, total = F.sum("label"), F.count("*")
    alt_log_likelihood = log_likelihood(positives, total) + log_likelihood(
        num_toxic - positives, num_texts - total
    )
    statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(num_toxic), F.lit(num_texts))
    )
    score = F.when(positives / total > num_toxic / num_texts, F.round(statistic, 6))
    occurrences = sample.select(
        "label", F.explode(_terms(_tokenize(F.col("text")))).alias("term")
    )
    term_scores = occurrences.groupBy("term").agg(score.alias("evidence"))
    ranked = term_scores.filter(F.col("evidence") >= MIN_LIKELIHOOD_RATIO).orderBy(
        F.desc("evidence"), "term"
    )
    return _drop_redundant_terms(dict(ranked.limit(limit).collect()))


def _drop_redundant_terms(term_scores: Mapping[str, float]) -> list[str]:
    """Drop stems and bigrams that score no higher than one of their words does alone.

    Such a bigram would only dilute the word's weight, and such a stem would cause false positives
    on other words.
    """
    words = {t for t in term_scores if not {" ", "-"} & set(t)}
    max_word_scores = defaultdict(float)
    for word in words:
        for form in [word, *(f"{word[:length]}-" for length in STEM_LENGTHS)]:
            max_word_scores[form] = max(max_word_scores[form], term_scores[word])
    return [
        term
        for term, score in term_scores.items()
        if term in words or score > max(max_word_scores[part] for part in term.split())
    ]


def compute_counterfactual_changes(
    texts: DataFrame, terms: Collection[str], identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Count how often `terms` are `gained` and `lost` when a sentence's identity term is swapped.

    For each mention, the swaps within one group of `identity_terms` have a total `weight` of 1.
    """
    swap_rows = [
        (a, b, 1 / (len(group) - 1))
        for group in identity_terms
        for a in group
        for b in group
    ]
    swaps = local_frame(
        texts.sparkSession, swap_rows, "mention string, other string, weight double"
    )
    identity_vocab = sorted({term for group in identity_terms for term in group})
    mention = F.col("mention")
    replacement = F.col("other")
    mentions = F.array_distinct(
        F.filter("words", lambda word: word.isin(identity_vocab))
    )
    swapped = F.transform(
        "words", lambda word: F.when(word == mention, replacement).otherwise(word)
    )
    before = _terms(F.col("words"), among=terms)
    after = _terms(swapped, among=terms)
    return (
        texts.select(F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"))
        .select(_tokenize(F.col("sentence")).alias("words"))
        .withColumn("mention", F.explode(mentions))
        .join(F.broadcast(swaps.filter("mention != other")), "mention")
        .groupBy(
            F.array_sort(F.array_except(after, before)).alias("gained"),
            F.array_sort(F.array_except(before, after)).alias("lost"),
        )
        .agg(F.round(F.sum("weight"), 6).alias("weight"))
    )


class _BinaryTermMatrix:
    """A sparse binary document-term matrix, with a 1 where a row contains the term."""

    def __init__(self, term_lists: pa.ChunkedArray, terms: Sequence[str]):
        self._shape = len(term_lists), len(terms)
        self._rows = pc.list_parent_indices(term_lists).to_numpy()
        self._terms = pc.index_in(
            pc.list_flatten(term_lists), pa.array(terms)
        ).to_numpy()

    def thinned(self, rng: np.random.Generator) -> _BinaryTermMatrix:
        masked = copy(self)
        keep_mask = rng.random(len(self._rows)) >= DROPOUT
        masked._rows, masked._terms = self._rows[keep_mask], self._terms[keep_mask]
        return masked

    def sum_by_row(self, term_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, term_values[self._terms], self._shape[0])

    def sum_by_term(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._terms, row_values[self._rows], self._shape[1])


def _fit(
    terms: Sequence[str],
    bias: np.ndarray,
    examples: pa.Table,
    swaps: pa.Table,
    fairness: float,
) -> np.ndarray:
    """Fit weights on log loss with elastic-net and swap penalties. Updates `bias` in place."""
    text_counts = examples["size"].to_numpy()
    toxic_counts = examples["toxic"].to_numpy()
    features = _BinaryTermMatrix(examples["terms"], terms)
    weights = np.zeros(len(terms))
    gained = _BinaryTermMatrix(swaps["gained"], terms)
    lost = _BinaryTermMatrix(swaps["lost"], terms)
    penalty_scale = 2 * fairness * swaps["weight"].to_numpy()
    rng = np.random.default_rng(0)

    def compute_gradients() -> list[np.ndarray]:
        masked = features.thinned(rng)
        error = (
            text_counts * (1 + np.tanh((masked.sum_by_row(weights) + bias) / 2)) / 2
            - toxic_counts
        )
        swap_grad = penalty_scale * (
            gained.sum_by_row(weights) - lost.sum_by_row(weights)
        )
        weight_grad = (
            masked.sum_by_term(error)
            + gained.sum_by_term(swap_grad)
            - lost.sum_by_term(swap_grad)
        )
        return [weight_grad + _L1 + _L2 * weights, error.sum(keepdims=True)]

    adam.minimise(
        [weights, bias],
        compute_gradients,
        _TRAINING_STEPS,
        rate=0.3,
        never_negative=[weights],
    )
    return weights
