"""Materialize intermediate results in the shared checkpoint directory to survive executor loss.

With `spark.cleaner.referenceTracking.cleanCheckpoints` enabled, Spark deletes each checkpoint once
it is no longer referenced. Long-running streams require this setting.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_scratch_root_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The location of a new, unused folder below `spark.checkpoint.dir`."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/plantwatch-{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so it can be reused without recomputation."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metrics: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the materialized `df` and the value of each SQL aggregate, computed in one pass."""
    observation = Observation()
    metric_cols = [
        F.expr(f"{metric} AS m{index}") for index, metric in enumerate(metrics)
    ]
    materialized_df = materialize(df.observe(observation, *metric_cols))
    values = observation.get
    return materialized_df, *(values[f"m{index}"] or 0 for index in range(len(metrics)))


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet, which is smaller than a checkpoint and allows column pruning."""
    location = new_scratch_path(df.sparkSession, label)
    df.write.parquet(location, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to a temporary one in local mode only."""
    context = spark.sparkContext
    with _scratch_root_lock:
        checkpoint_dir = context.getCheckpointDir()
        root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="plantwatch-")
        if not checkpoint_dir:
            context.setCheckpointDir(root)
        return root
