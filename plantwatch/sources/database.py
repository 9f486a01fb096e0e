"""JDBC queries and bulk writes against an external database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC database that all executors can reach.

    `options` are passed to Spark's JDBC source. Besides credentials, set `partitionColumn`,
    `lowerBound`, `upperBound` and `numPartitions` to read a large result in parallel.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        reader = spark.read.format("jdbc").options(**self.options)
        return reader.options(url=self.url, dbtable=f"({sql}) answer").load()

    def save(self, df: DataFrame, table: str, columns: Sequence[str]) -> None:
        """Bulk overwrite `table` with the given columns of `df`.

        A missing table is created. An existing one is truncated to preserve its keys and grants.
        """
        writer = df.select(*columns).write.format("jdbc").options(**self.options)
        writer.options(url=self.url, dbtable=table, truncate=True).mode(
            "overwrite"
        ).save()
