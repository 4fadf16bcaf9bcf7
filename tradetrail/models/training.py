"""Training, persistence and evaluation of the binary classifiers.

The models are logistic regressions on a small feature set. The optimum is unique and there is no
sampling, so the same input produces the same scores regardless of partitioning.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import local_frame
from tradetrail.storage.folders import (
    Folder,
    VersionedRecord,
    Record,
    generate_unique_name,
)
from tradetrail.storage.scratch import materialize

log = logging.getLogger(__name__)

TRAINING_ROWS_PER_TASK = 250_000

# Round scores well above the floating-point noise caused by varying summation order.
SCORE_DECIMALS = 6


class ModelStore:
    """Versioned storage for one model that tracks the current version and its metrics.

    With `reuse`, scoring uses the current version and training runs only if none exists.
    """

    def __init__(self, folder: Folder, reuse: bool = False):
        self._folder = folder
        self._reuse = reuse
        self._journal = VersionedRecord(folder / "current")

    def saved(self, train_fn: Callable[[], MLWritable]) -> str:
        """Return the path of the model to score with, training and saving one if needed."""
        if self._reuse and (current := self.report()):
            return current["path"]
        path = (self._folder / generate_unique_name()).path
        train_fn().save(path)
        return path

    def publish(self, path: str, **report: object) -> None:
        log.info("model %s: %s", path, report)
        self._journal.update(lambda _: {"path": path, **report})

    def report(self) -> Record:
        return self._journal.current()


def repartition_deterministically(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition and sort within partitions by `key` so that training is reproducible."""
    num_partitions = max(1, math.ceil(df.count() / TRAINING_ROWS_PER_TASK))
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key)


def train_and_score(
    examples: DataFrame,
    store: ModelStore,
    *,
    key: Sequence[str],
    features: Mapping[str, Column],
    label: Column,
    is_training: Column,
    is_held_out: Column,
) -> DataFrame:
    """Fit and save a model on the labelled training rows, then score all rows with the saved model.

    Returns the `key` columns, `label`, `is_held_out` and `score`. Null features are imputed as 0.
    """
    values = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features.values())
    )
    columns = {
        "label": label,
        "is_training": is_training,
        "is_held_out": is_held_out,
        "x": values,
    }
    df = materialize(examples.withColumns(columns).select(*key, *columns))
    path = store.saved(lambda: _fit(df.filter("is_training"), key, len(features)))

    model = LogisticRegressionModel.load(path)
    score = F.round(vector_to_array("probability")[1], SCORE_DECIMALS).alias("score")
    scored = model.transform(_with_feature_vector(df)).select(
        *key, "label", "is_held_out", score
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    store.publish(
        path, weights=weights, held_out=compute_metrics(scored.filter("is_held_out"))
    )
    return scored


def _fit(
    df: DataFrame, key: Sequence[str], num_features: int
) -> LogisticRegressionModel:
    """Fit the model, adding an all-zero row per class as a weak prior in case a class is absent."""
    prior_rows = [(label, [0.0] * num_features) for label in (False, True)]
    prior_df = local_frame(
        df.sparkSession, prior_rows, "label boolean, x array<double>"
    )
    train_df = (
        df.dropna(subset="label")
        .unionByName(prior_df, allowMissingColumns=True)
        .withColumn("label", F.col("label").cast("double"))
    )
    lr = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5)
    return lr.fit(
        _with_feature_vector(repartition_deterministically(train_df, [*key, "label"]))
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("x"))


def compute_metrics(scored: DataFrame) -> Record:
    """Return the row count, positive count, mean score and ROC AUC of the labelled rows."""
    labelled = scored.dropna(subset="label").select(F.col("label").cast("int"), "score")
    total, positives, mean = labelled.agg(
        F.count("*"), F.sum("label"), F.avg("score")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(labelled) if positives and positives < total else None
    return {
        "rows": total,
        "positives": positives or 0,
        "mean_score": mean,
        "roc_area": auc,
    }
