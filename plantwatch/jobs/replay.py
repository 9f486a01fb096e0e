"""End-to-end pipeline from the poll and topology exports to the dashboard's flagged devices."""

from pyspark.sql import DataFrame

from plantwatch.concurrency import run_concurrently
from plantwatch.jobs.lookup import load_device_json
from plantwatch.jobs.topology import export_devices
from plantwatch.operators.health import build_house_links
from plantwatch.operators.readings import encode_lines
from plantwatch.sources.topics import FolderTopic
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming.monitor import HealthMonitor


def replay_export(
    polls: DataFrame, topology_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Load the topology, replay the polls through the monitor, and return the flagged devices.

    Each stage reads the previous stage's output under `output_dir`, which must be a new directory.
    """
    spark = polls.sparkSession
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    topic = FolderTopic(f"{output_dir}/topic")
    run_concurrently(
        spark,
        lambda: load_device_json(
            warehouse, export_devices(topology_lines, f"{output_dir}/export")
        ),
        lambda: topic.publish(encode_lines(polls)),
    )
    monitor = HealthMonitor(warehouse)
    monitor.use_links(build_house_links(warehouse.lookup.devices.read()))
    monitor.catch_up(topic.read_stream(spark))
    # The links are built from the lookup table's devices, so only those ids can be flagged.
    flagged_devices = warehouse.lookup.read(devices_only=True).filter("mer_flag = 1")
    return flagged_devices.select(
        "id",
        "device_type",
        "latitude",
        "longitude",
        "house_id",
        "node_path",
        "topology_level",
    )
