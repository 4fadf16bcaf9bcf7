"""SparkSession setup and default performance tuning for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect performance, not results. STARTUP_CONF can only be set at startup.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Each job runs many plans, so cache their generated code and skip per-column call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TUNING_CONF = {
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # List the lake's date partitions in a few tasks instead of one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Adaptive query execution (AQE) renders the plan as text after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def get_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit options override `TUNING_CONF`."""
    builder = SparkSession.builder.appName("tradetrail").config(
        map=STARTUP_CONF | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for key, value in TUNING_CONF.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
