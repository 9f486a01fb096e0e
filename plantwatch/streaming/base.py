"""Base classes for streaming jobs, handling storage location, triggers and checkpointing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantwatch.functions.times import BATCH_SECONDS
from plantwatch.operators.health import HOUSE_MODEM_KEYS, MODEM_FLAGS_DDL
from plantwatch.operators.partitions import OFFSET_KEYS, assign_message_offsets
from plantwatch.storage.scratch import materialize, materialize_with_metrics
from plantwatch.storage.tables import KeyedTable, RevisableTable, Table
from plantwatch.storage.warehouse import Warehouse

_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class StreamJob(ABC):
    """Base streaming job. A new instance on the same warehouse resumes from the last checkpoint."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = warehouse.job_folder(self.name)
        self._tables: list[Table] = []

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer for `source`, without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. Safe to read while the job is running."""

    def start(
        self, source: DataFrame, every_seconds: int = BATCH_SECONDS
    ) -> StreamingQuery:
        """Start the streaming query with a processing-time trigger of `every_seconds` seconds."""
        return (
            self._checkpointed(source)
            .trigger(processingTime=f"{every_seconds} seconds")
            .start()
        )

    def catch_up(self, source: DataFrame) -> None:
        """Process all available source data since the last checkpoint, then stop."""
        query = self._checkpointed(source).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def tables(self) -> list[Table]:
        """Return the tables owned by this job, for maintenance."""
        return list(self._tables)

    def _checkpointed(self, source: DataFrame) -> DataStreamWriter:
        return self.writer(source).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def _table(self, name: str, schema: str, **options) -> Table:
        self._tables.append(
            Table(self.spark, f"{self.folder}/{name}", schema, **options)
        )
        return self._tables[-1]

    def _keyed_table(self, name: str, schema: str, **options) -> KeyedTable:
        self._tables.append(
            KeyedTable(self.spark, f"{self.folder}/{name}", schema, **options)
        )
        return self._tables[-1]

    def _revisable_table(
        self, name: str, schema: str, *key_columns: str
    ) -> RevisableTable:
        table = RevisableTable(
            self.spark, f"{self.folder}/{name}", schema, key=key_columns
        )
        self._tables += [table.rows, table.withdrawals]
        return table

    def _modem_flags_table(self) -> KeyedTable:
        """Register the state table holding the latest flag per house and modem."""
        return self._keyed_table(
            "modems", MODEM_FLAGS_DDL, key=HOUSE_MODEM_KEYS, order=["msg_offset"]
        )


class MicroBatchJob(StreamJob):
    """Base job that updates its tables with batch DataFrame operations via `foreachBatch`."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._numbering = self._table("numbering", "next_offset bigint")

    @abstractmethod
    def process(self, rows: DataFrame, batch: str) -> None:
        """Process one micro-batch. `batch` labels its writes and is stable across retries."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        # Set on the stream's cloned session so that small cached batches use fewer partitions.
        rows.sparkSession.conf.set(_COALESCE_CACHED_CONF, "true")
        # Batch IDs reset with a new checkpoint, so include the query ID to keep labels unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = f"{query_id}-{batch_id}"
        if {"msg_offset", *OFFSET_KEYS} <= set(rows.columns):
            rows = self._lined_up(rows, batch)
        self.process(rows, batch)
        self.warehouse.publish_views()

    def _lined_up(self, records: DataFrame, batch: str) -> DataFrame:
        """Assign global offsets across partitions, higher than those of all earlier batches.

        Offsets start no lower than the batch's earliest arrival time in microseconds, so records
        from a new job also supersede those written by a previous job.
        """
        metrics = ("count(*)", "unix_micros(min(received_at))")
        records, record_count, min_arrival_micros = materialize_with_metrics(
            records, *metrics
        )
        (next_offset,) = (
            self._numbering.read(before=batch).agg(F.max("next_offset")).first()
        )
        start_offset = max(next_offset or 0, min_arrival_micros)
        self._numbering.replace(
            self.spark.sql(f"SELECT {start_offset + record_count}L AS next_offset"),
            batch,
        )
        return materialize(assign_message_offsets(records, start_offset))


class TopologyAwareJob(StreamJob):
    """Base job that stores the subset of the topology it needs alongside its state."""

    topology_schema: str
    house_column = "hse_id"

    def __init__(self, warehouse: Warehouse, **kwargs):
        super().__init__(warehouse, **kwargs)
        self.topology = self._table(
            "topology", self.topology_schema, sort_by=[self.house_column]
        )
        self._cached: DataFrame | None = None

    @abstractmethod
    def _condense_topology(self, lines: DataFrame) -> DataFrame:
        """Build the rows of the `topology` table from topology export lines."""

    def use_topology(self, lines: DataFrame) -> None:
        """Set the topology before the first run. Later calls are no-ops, as state depends on it."""
        if not self.topology.is_written():
            self.topology.replace(self._condense_topology(lines))

    def catch_up(self, source: DataFrame) -> None:
        try:
            super().catch_up(source)
        finally:
            self.release_topology()

    def cached_topology(self) -> DataFrame:
        """Return the `topology` table, partitioned by house and cached across micro-batches."""
        if self._cached is None:
            partitioned = self.topology.read().repartition(self.house_column)
            self._cached = partitioned.sortWithinPartitions(self.house_column).persist()
        return self._cached

    def release_topology(self) -> None:
        """Unpersist the cached topology, for example after stopping the job."""
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None

    def _checkpointed(self, source: DataFrame) -> DataStreamWriter:
        if not self.topology.is_written():
            raise RuntimeError(
                f"the job {self.name} has no topology yet; call use_topology first"
            )
        return super()._checkpointed(source)


def get_keys_to_refresh(table: Table, changed_keys: DataFrame) -> DataFrame | None:
    """Return the keys to recompute in a derived table, or None (all keys) on the initial load."""
    return changed_keys if table.is_written() else None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse by several writes in a micro-batch, and unpersist on exit."""
    try:
        # Populate the cache eagerly; otherwise each write would start computing the DataFrame.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
