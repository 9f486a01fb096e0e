"""Build the lookup table from devices, their paths and their flag writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.text import token_id
from plantwatch.operators.keyed import get_latest_per_key
from plantwatch.operators.paths import with_paths

_FLAG_COLUMNS = ("id", "mer_flag", "topology_level")


def with_node_path(devices: DataFrame) -> DataFrame:
    """Add `node_path`, the ids of `path` joined by '|'."""
    return devices.withColumn("node_path", F.array_join("path", "|"))


def split_path(path_column: str) -> Column:
    """Split the pipe-delimited `path_column` into an array."""
    return F.expr(rf"IF({path_column} <> '', split({path_column}, r'\|'), array())")


def with_target_id(flag_writes: DataFrame) -> DataFrame:
    """Add the target `id` parsed from each flag write's `device_key`, or null if there is none."""
    return flag_writes.withColumn("id", token_id("device_key"))


def get_latest_flags(flag_writes: DataFrame) -> DataFrame:
    """Return the flag and level from the latest write per id, even if they are null."""
    writes_with_id = with_target_id(flag_writes).filter("id IS NOT NULL")
    return get_latest_per_key(writes_with_id.drop("device_key"), ["id"], ["write_no"])


def merge_devices_and_flags(
    devices: DataFrame, flags: DataFrame, devices_only: bool = False
) -> DataFrame:
    """Return one row per id in `devices` or `flags`, with nulls for the missing side.

    This is a full outer join written as a union, so that Spark can push a filter on `id` down to
    the file scan and point lookups read very little data.
    `devices_only` excludes ids with no matching device, which saves a second scan of both sides.
    """
    flags = flags.select(*_FLAG_COLUMNS)
    devices_with_flags = devices.join(flags, "id", "left")
    if devices_only:
        return devices_with_flags
    unmatched_flags = flags.join(devices.select("id"), "id", "left_anti")
    return devices_with_flags.unionByName(unmatched_flags, allowMissingColumns=True)


def build_lookup(devices: DataFrame, flags: DataFrame) -> DataFrame:
    """Like `merge_devices_and_flags`, but also compute paths for devices that have none yet.

    Flags are joined first, while the rows are narrow. Ids with no matching device are set to null
    during traversal, so no path passes through them, and their own path is null.
    """
    keyed_devices = devices.withColumn("lookup_id", F.col("id"))
    keyed_flags = flags.select(*_FLAG_COLUMNS).withColumnRenamed("id", "lookup_id")
    device_paths = with_paths(keyed_devices.join(keyed_flags, "lookup_id", "full"))
    restored_columns = {
        "id": F.col("lookup_id"),
        "path": F.expr("IF(id IS NULL, NULL, path)"),
    }
    return with_node_path(device_paths.withColumns(restored_columns))
