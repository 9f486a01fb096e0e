"""Helpers for measuring the input rows and shuffle bytes of Spark jobs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    rows_read: int
    shuffled_bytes: int


def collect_stage_metrics(
    spark: SparkSession, workload: Callable[[], object]
) -> StageMetrics:
    """Run `workload` and sum the metrics of all stages that run during it, including streaming ones."""
    first_stage_id = (
        max(
            (stage.stageId() for stage in _get_latest_stages(spark, newest=1)),
            default=-1,
        )
        + 1
    )
    workload()
    (last_stage,) = _get_latest_stages(spark, newest=1)
    stages = [
        s
        for s in _get_latest_stages(spark, last_stage.stageId() + 1 - first_stage_id)
        if s.stageId() >= first_stage_id
    ]
    return StageMetrics(
        sum(s.inputRecords() for s in stages),
        sum(s.shuffleWriteBytes() for s in stages),
    )


def _get_latest_stages(spark: SparkSession, newest: int) -> list:
    scala_context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    scala_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = scala_context.statusStore().stageList(
        None, False, False, no_quantiles, None
    )
    return list(jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages.take(newest)))
