"""Exports, structural reports and data quality checks for the device topology."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.jobs.topology import export_devices, map_households
from plantwatch.operators.devices import get_latest_devices
from plantwatch.operators.paths import LINK_COLUMNS, with_paths
from plantwatch.plans.inputs import Inputs
from plantwatch.reports import topology
from plantwatch.sources.files import DEVICE_JSON_FIELDS, read_device_json
from plantwatch.storage.scratch import new_scratch_path


def device_paths_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each device and its path to the root as JSON Lines, then read the export back.

    All fields are strings, with '' for missing values. `node_path` joins the upstream ids with '|',
    nearest first.
    """
    topology_rows = Inputs(spark, data_dir).table("topology_rows")
    export_path = export_devices(topology_rows, new_scratch_path(spark, "export"))
    return read_device_json(spark, export_path).select(*DEVICE_JSON_FIELDS)


def household_topology_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household line with its upstream path, as written to the household map CSV.

    One row per export line with a house. `upstream_path` joins `id_type` names with '|', nearest
    first.
    """
    topology_rows = Inputs(spark, data_dir).table("topology_rows")
    return map_households(topology_rows, new_scratch_path(spark, "household-map"))


def household_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device at each level of every household's upstream path.

    One row per household and level, from the household itself (level 0) to its root. Join to this
    table to roll up at any depth.
    """
    return topology.get_household_levels(Inputs(spark, data_dir).devices())


def subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each device's subtree.

    Counts the downstream devices, households and distinct houses that would lose service during
    maintenance on the device.
    """
    return topology.compute_subtree_sizes(Inputs(spark, data_dir).devices())


def topology_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality issues in the topology export.

    One row per line and issue, for the export's maintainers. Valid lines are omitted.
    """
    data = Inputs(spark, data_dir)
    return topology.audit_topology(data.table("topology_rows"), data.devices())


def topology_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff of the topology updates for review before loading.

    New devices (`is_new`) have one row per non-null field.
    """
    data = Inputs(spark, data_dir)
    return topology.find_field_changes(
        data.devices(), get_latest_devices(data.table("topology_updates"))
    )


def topology_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that cannot reach a root because of a cycle in the upstream links.

    One row per device in or downstream of a cycle. Each cycle is identified by its smallest device
    id so that its rows can be fixed together.
    """
    devices = Inputs(spark, data_dir).devices()
    return topology.find_cycles(with_paths(devices.select(*LINK_COLUMNS)))


def plant_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the plant's connected trees, including fragments not rooted at an optical node.

    One row per root, with the size, depth and bounding box of its tree. Devices in or downstream of
    a cycle are excluded.
    """
    return topology.summarize_trees(Inputs(spark, data_dir).devices())


def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route length in metres from each geolocated device to its root.

    Sums great-circle distances between devices, so the result is a lower bound on cable length.
    """
    return topology.compute_route_lengths(Inputs(spark, data_dir).devices())


def flagged_device_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the households downstream of a device flagged red in the lookup table.

    These are the customers to notify. Each row includes the nearest and topmost red devices on the
    household's path.
    """
    data = Inputs(spark, data_dir)
    return topology.find_households_below_flagged(data.devices(), data.flags())
