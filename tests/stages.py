"""Helpers for reading stage metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages that ran inside the block."""
    last_stage_id = max(
        (stage.stageId() for stage in _get_recent_stages(spark, 1)), default=-1
    )
    stages = []
    yield stages
    stages += [
        stage
        for stage in _get_recent_stages(spark, 500)
        if stage.stageId() > last_stage_id and stage.numCompleteTasks()
    ]


def _get_recent_stages(spark: SparkSession, limit: int) -> list:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    stages_newest_first = (
        sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, [])
    )
    return [
        stages_newest_first.apply(i)
        for i in range(min(limit, stages_newest_first.size()))
    ]
