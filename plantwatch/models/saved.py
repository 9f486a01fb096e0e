"""Persist a fitted model as one line of JSON on any file system that Spark can access."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SavedModel:
    """Base class for models whose fields are JSON-serializable numbers and lists of numbers."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        model_json = F.lit(json.dumps(asdict(self)))
        spark.range(1, numPartitions=1).select(model_json).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(**json.loads(spark.read.text(path).first().value))
