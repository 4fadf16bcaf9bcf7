"""Measure shuffle and output record counts using Spark's stage metrics."""

from collections import Counter


def _list_stages(spark):
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    return sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)


def measure_cost(spark, action):
    """Run `action` and count its `shuffled` and `written` rows. Stages are listed newest first."""
    spark.range(1).collect()
    baseline_stage_id = _list_stages(spark).head().stageId()
    action()
    metrics = Counter()
    stages = _list_stages(spark).iterator()
    while stages.hasNext() and (stage := stages.next()).stageId() > baseline_stage_id:
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
    return metrics
