"""Batch jobs that load, update and query the lookup table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.concurrency import run_concurrently
from plantwatch.operators.devices import (
    get_latest_devices,
    get_lines_without_id,
    with_coordinates,
)
from plantwatch.operators.keyed import materialize_keys, get_latest_per_key
from plantwatch.operators.lookup import split_path, with_target_id
from plantwatch.operators.paths import with_paths
from plantwatch.reports.dashboard import cast_to_strings
from plantwatch.schemas import DEVICE_FIELDS
from plantwatch.sources.database import JdbcSource
from plantwatch.sources.files import FILE_POSITION_COLUMNS, read_device_json
from plantwatch.storage.scratch import materialize, materialize_with_metrics
from plantwatch.storage.warehouse import Warehouse


def load_device_json(warehouse: Warehouse, location: str) -> None:
    """Create the dashboard's tables if needed and upsert devices from exported JSON lines.

    Lines are deduplicated by id, keeping the last. Lines without a valid device are quarantined.
    """
    warehouse.create()
    parsed = read_device_json(warehouse.spark, location)
    # Materialize so the JSON is parsed only once. Only quarantined rows need the raw line.
    lines, invalid_count, separator_id_count = materialize_with_metrics(
        parsed.withColumn("line", F.expr("IF(readable, NULL, line)")),
        "count_if(NOT readable)",
        "count_if(readable AND contains(id, '|'))",
    )
    invalid_lines = lines.filter("NOT readable") if invalid_count else lines.limit(0)
    latest_devices = get_latest_per_key(
        lines.filter("readable"), ["id"], FILE_POSITION_COLUMNS
    ).selectExpr(
        *[f"nullif({name}, '') AS {name}" for name in DEVICE_FIELDS], "node_path"
    )
    devices, path = with_coordinates(latest_devices), split_path("node_path")
    if separator_id_count:
        # Splitting breaks ids that contain '|', so prefer the computed path if it matches node_path.
        devices = with_paths(devices)
        path = F.when(
            F.expr("array_join(path, '|') = node_path"), F.col("path")
        ).otherwise(path)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.lookup.devices.upsert(devices.withColumn("path", path)),
        lambda: warehouse.quarantine("device_json").append(invalid_lines),
    )


def build_lookup_rows(devices: DataFrame) -> DataFrame:
    """Convert devices to lookup table rows, with numeric coordinates and paths."""
    return with_paths(with_coordinates(devices.select(*DEVICE_FIELDS)))


def load_devices(warehouse: Warehouse, devices: DataFrame) -> None:
    """Upsert devices and their paths directly into the lookup table, skipping the JSON export."""
    warehouse.create()
    warehouse.lookup.devices.upsert(build_lookup_rows(devices))


def apply_flag_writes(warehouse: Warehouse, flag_writes: DataFrame) -> None:
    """Upsert flags and levels from a write log, independent of arrival order and batching."""
    writes = with_target_id(flag_writes)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.lookup.flags.upsert(writes.filter("id IS NOT NULL")),
        lambda: warehouse.quarantine("flag_writes").append(
            writes.filter("id IS NULL").distinct()
        ),
    )


def reload_topology(warehouse: Warehouse, update_lines: DataFrame) -> DataFrame:
    """Upsert a newer export into the lookup table, recomputing all paths and preserving flags.

    Only changed devices are written. Returns the `id` of every device that is new
    or whose path has changed.
    """
    table = warehouse.lookup.devices
    updates = with_coordinates(get_latest_devices(update_lines))
    changed = materialize(_find_changed_devices(table.read(), updates))
    run_concurrently(
        warehouse.spark,
        lambda: table.upsert(changed),
        lambda: warehouse.quarantine("topology_lines").append(
            get_lines_without_id(update_lines)
        ),
    )
    return materialize_keys(changed.filter("rerouted").select("id"))


def _find_changed_devices(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the devices whose fields (`edited`) or path (`rerouted`) changed, with new paths.

    A path is unchanged if it has the same length and contains no changed link. This check avoids
    shuffling the old paths to compare them.
    """
    device_struct = f"struct({', '.join(DEVICE_FIELDS)})"
    before = existing.selectExpr(
        "id", f"{device_struct} AS old", "size(path) AS old_depth"
    )
    merged = before.join(
        updates.selectExpr("id", f"{device_struct} AS update"), "id", "full"
    )
    after = merged.withColumn("new", F.coalesce("update", "old")).selectExpr(
        "new.*",
        "old_depth",
        "NOT new <=> old AS edited",
        "NOT new.upstream_device_id <=> old.upstream_device_id AS relinked",
    )
    uses_new_link = F.expr("array_contains(slice(carried, 1, size(path)), true)")
    is_rerouted = uses_new_link | F.expr("NOT size(path) <=> old_depth")
    devices = with_paths(after, carry="relinked").withColumn("rerouted", is_rerouted)
    return devices.filter("edited OR rerouted").select(*existing.columns, "rerouted")


def query_as_text(
    warehouse: Warehouse,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    database: JdbcSource | None = None,
) -> DataFrame:
    """Run a query and return every column as a trimmed string.

    It runs on the warehouse's tables, with `:name` markers bound to `parameters`, or on `database`
    if one is given.
    """
    if database is not None:
        if parameters:
            raise ValueError("parameters can be bound only in queries on the warehouse")
        return cast_to_strings(database.query(warehouse.spark, sql))
    warehouse.register_views()
    return cast_to_strings(warehouse.spark.sql(sql, args=dict(parameters or {})))
