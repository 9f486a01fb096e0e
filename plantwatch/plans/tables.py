"""Load or update the warehouse tables and return their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.jobs.households import save_topology_flags
from plantwatch.jobs.lookup import (
    apply_flag_writes,
    load_device_json,
    load_devices,
    query_as_text,
    reload_topology,
)
from plantwatch.jobs.topology import export_devices
from plantwatch.plans.inputs import Inputs
from plantwatch.schemas import LOOKUP_COLUMNS
from plantwatch.storage.scratch import new_scratch_path


def lookup_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table after loading it from the JSON Lines device export.

    One row per device, with numeric coordinates and null flags.
    """
    data = Inputs(spark, data_dir)
    warehouse = data.new_warehouse()
    export_path = export_devices(
        data.table("topology_rows"), new_scratch_path(spark, "export")
    )
    load_device_json(warehouse, export_path)
    return warehouse.lookup.read().select(*LOOKUP_COLUMNS)


def lookup_flag_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table after upserting the flag writes.

    The latest write per id updates only the flag and level. Ids that match no device are inserted
    as new rows.
    """
    data = Inputs(spark, data_dir)
    warehouse = data.new_warehouse()
    load_devices(warehouse, data.devices())
    apply_flag_writes(warehouse, data.table("flag_writes"))
    return warehouse.lookup.read().select(*LOOKUP_COLUMNS)


def lookup_topology_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged lookup table after topology updates, with a `path_changed` column.

    Moving a device changes the paths of all its descendants, even those absent from the update.
    Existing flags are preserved.
    """
    data = Inputs(spark, data_dir)
    warehouse = data.flagged_warehouse()
    rerouted = reload_topology(warehouse, data.table("topology_updates"))
    rerouted = rerouted.withColumn("path_changed", F.lit(True))
    joined = warehouse.lookup.read().join(rerouted, "id", "left")
    return joined.select(*LOOKUP_COLUMNS, "path_changed").fillna(
        {"path_changed": False}
    )


def lookup_text_scan(
    spark: SparkSession, data_dir: str, sql: str = "SELECT * FROM lookup"
) -> DataFrame:
    """Query the flagged lookup table and return every value as a trimmed string.

    This is the format that table widgets expect. Nulls become empty strings.
    """
    return query_as_text(Inputs(spark, data_dir).flagged_warehouse(), sql)


def topology_flags_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topology flag table after saving each house's flag and next upstream device.

    One row per mapped house that has reported. Rows that exceed the table's 30-character column
    limit are rejected rather than truncated.
    """
    data = Inputs(spark, data_dir)
    warehouse = data.new_warehouse()
    save_topology_flags(warehouse, data.table("modem_polls"), data.devices())
    return warehouse.topology_flags.read()
