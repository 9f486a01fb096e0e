"""Shared query inputs derived from the tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plantwatch.concurrency import run_concurrently
from plantwatch.jobs.lookup import apply_flag_writes, load_devices
from plantwatch.operators.devices import get_latest_devices
from plantwatch.operators.health import house_modems
from plantwatch.operators.lookup import get_latest_flags
from plantwatch.operators.readings import message_readings, poll_readings
from plantwatch.sources.dataset import read_table, stream_table
from plantwatch.storage.scratch import new_scratch_path
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming.base import StreamJob, TopologyAwareJob


@dataclass(frozen=True)
class Inputs:
    """Provides a query with the raw and derived tables of a data directory."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str = "telemetry_messages") -> DataFrame:
        """Read a raw table as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, name)

    def poll_readings(self) -> DataFrame:
        """Return the valid readings from the poll export."""
        return poll_readings(self.table("modem_polls"))

    def message_readings(self) -> DataFrame:
        """Return the valid readings from the live topic."""
        return message_readings(self.table("telemetry_messages"))

    def house_modems(self) -> DataFrame:
        """Return the latest poll reading for each (house, modem) pair."""
        return house_modems(self.poll_readings(), "poll_no")

    def devices(self) -> DataFrame:
        """Return the latest record for each device in the topology export."""
        return get_latest_devices(self.table("topology_rows"))

    def flags(self) -> DataFrame:
        """Return the latest flag written for each device ID."""
        return get_latest_flags(self.table("flag_writes"))

    def new_warehouse(self, database: str | None = None) -> Warehouse:
        """Create an empty warehouse in a scratch directory."""
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), database
        )

    def flagged_warehouse(self) -> Warehouse:
        """Create a warehouse and load the devices and their flags into its lookup table."""
        warehouse = self.new_warehouse()
        run_concurrently(
            self.spark,
            lambda: load_devices(warehouse, self.devices()),
            lambda: apply_flag_writes(warehouse, self.table("flag_writes")),
        )
        return warehouse

    def run_stream(self, job_cls: type[StreamJob], **job_kwargs) -> DataFrame:
        """Run a new streaming job over all messages and return its result."""
        job = job_cls(self.new_warehouse(), **job_kwargs)
        if isinstance(job, TopologyAwareJob):
            job.use_topology(self.table("topology_rows"))
        job.catch_up(self.stream())
        return job.result()
