"""Cluster insiders by trading profile to tell routine sellers and grant recipients from buyers."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import run_concurrently
from tradetrail.models.training import repartition_deterministically
from tradetrail.storage.keyed import KeyedTable
from tradetrail.storage.scratch import ScratchSpace, materialize

# Maps each profile feature to its transaction code.
PROFILE_CODES = {
    "buy_share": "P",
    "sale_share": "S",
    "grant_share": "A",
    "exercise_share": "M",
    "tax_share": "F",
}
NUM_SEGMENTS = 5

# K-means finds only a local optimum, so run it with this many seeds and keep the best model.
NUM_RESTARTS = 3


def build_owner_profiles(transactions: DataFrame) -> DataFrame:
    """Compute the fraction of each owner's transactions with each code in `PROFILE_CODES`."""
    code = F.col("transaction_code")
    return transactions.groupBy("owner_cik").agg(
        *(
            (F.count_if(code == value) / F.count("*")).alias(name)
            for name, value in PROFILE_CODES.items()
        )
    )


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(F.array(*PROFILE_CODES)))


def _fit(distinct_profiles: DataFrame, num_segments: int) -> KMeansModel:
    points = _with_feature_vector(
        repartition_deterministically(distinct_profiles, list(PROFILE_CODES))
    )
    make_estimator = partial(
        KMeans,
        k=num_segments,
        weightCol="owners",
        predictionCol="segment",
        initSteps=num_segments,
    )
    fit_tasks = [
        partial(make_estimator(seed=seed, maxIter=100).fit, points)
        for seed in range(NUM_RESTARTS)
    ]

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return -num_nonempty, float(f"{model.summary.trainingCost:.9g}")

    return min(run_concurrently(points.sparkSession, *fit_tasks), key=selection_key)


def segment_insiders(
    transactions: DataFrame, centroids: KeyedTable, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each owner's profile and `segment`; overwrite `centroids` with segment means and sizes.

    Most owners share a few profiles, so distinct profiles are clustered, weighted by owner count.
    """
    profiles = materialize(build_owner_profiles(transactions))
    distinct_profiles, num_distinct = ScratchSpace(
        transactions.sparkSession
    ).save_counting(profiles.groupBy(*PROFILE_CODES).agg(F.count("*").alias("owners")))
    if min(num_segments, num_distinct) < 2:
        assigned = profiles.withColumn("segment", F.lit(0))
    else:
        model = _fit(distinct_profiles, min(num_segments, num_distinct))
        assigned = model.transform(_with_feature_vector(profiles)).drop("features")
    centroids.replace(
        assigned.groupBy("segment").agg(
            *(F.avg(name).alias(name) for name in PROFILE_CODES),
            F.count("*").alias("owners"),
        )
    )
    return assigned
