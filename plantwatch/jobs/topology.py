"""Build the device JSON Lines file and the household map from the topology export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.concurrency import run_concurrently
from plantwatch.functions.text import device_token, null_if_empty
from plantwatch.operators.devices import (
    clean_lines,
    get_latest_devices,
    get_first_listed_devices,
    households,
    get_lines_without_id,
)
from plantwatch.operators.health import LEVELS
from plantwatch.operators.keyed import join_skewed
from plantwatch.operators.lookup import split_path, with_node_path
from plantwatch.operators.paths import ends_in_loop, is_on_cycle, with_paths
from plantwatch.reports.topology import find_cycles
from plantwatch.schemas import HOUSEHOLD_MAP_FIELDS
from plantwatch.sources.files import (
    read_household_map,
    write_device_json,
    write_household_map,
)
from plantwatch.storage.scratch import materialize
from plantwatch.storage.warehouse import Warehouse


def export_devices(lines: DataFrame, output_dir: str) -> str:
    """Write every device and its path as JSON Lines, and return the output location.

    Also writes lines without an id to `quarantine` and devices on a cycle to `loops`.
    """
    devices = get_latest_devices(lines)
    if "attributes" in lines.columns:
        devices = devices.join(
            lines.select("line_no", "attributes").hint("merge"), "line_no"
        )
    device_paths = with_paths(devices)
    output_path = f"{output_dir}/devices"
    run_concurrently(
        lines.sparkSession,
        lambda: write_device_json(with_node_path(device_paths), output_path),
        lambda: get_lines_without_id(lines).write.parquet(f"{output_dir}/quarantine"),
        lambda: find_cycles(device_paths.filter(is_on_cycle())).write.parquet(
            f"{output_dir}/loops"
        ),
    )
    return output_path


def map_households(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write each household line and its upstream path of `id_type` tokens as CSV to `map`.

    Includes every line with a house, even duplicates. Upstream ids resolve to their first line.
    Households whose path ends at an unknown id or in a cycle are also written to `broken`.
    `legend` maps each `id_type` token to its id, since both parts may contain '_' or '|'.
    Returns the map with each line's `line_no`.
    """
    household_paths = materialize(_trace_household_paths(lines))
    household_map = household_paths.select("line_no", *HOUSEHOLD_MAP_FIELDS).fillna("")
    broken_paths = household_paths.filter("problem IS NOT NULL")
    broken_paths = broken_paths.select(
        "line_no", "id", "house_id", "stop_id", "problem"
    )
    token = device_token("id", "device_type").alias("token")
    run_concurrently(
        lines.sparkSession,
        lambda: write_household_map(household_map, f"{output_dir}/map"),
        lambda: get_first_listed_devices(lines)
        .select(token, "id")
        .write.parquet(f"{output_dir}/legend"),
        lambda: broken_paths.write.parquet(f"{output_dir}/broken"),
    )
    return household_map


def read_household_paths(
    warehouse: Warehouse, input_dir: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read each household's `id`, `house_id` and monitored `path` from `map_households` output.

    Each upstream hop must match exactly one device in the legend. Otherwise the path is truncated
    there, and the line is quarantined in the warehouse with its `unresolved` suffix.
    """
    legend = warehouse.spark.read.schema("token string, id string").parquet(
        f"{input_dir}/legend"
    )
    (max_segments,) = legend.agg(F.max(F.size(split_path("token")))).first()
    lines = read_household_map(
        warehouse.spark, f"{input_dir}/map", line_breaks=line_breaks
    )
    lines = lines.withColumn("id", null_if_empty("id")).selectExpr(
        "id",
        "house_id",
        "CAST(array() AS array<string>) AS path",
        "upstream_path AS unresolved",
    )
    for _ in range(max(LEVELS)):
        lines = _resolve_next_device(
            materialize(lines.distinct()), legend, max_segments or 1
        )
    lines = materialize(lines)
    unresolved_lines = lines.filter(f"unresolved <> '' AND size(path) < {max(LEVELS)}")
    warehouse.quarantine("household_map").append(unresolved_lines)
    return lines.drop("unresolved")


def _resolve_next_device(
    lines: DataFrame, legend: DataFrame, max_segments: int
) -> DataFrame:
    """Move the leading device from `unresolved` to `path` if exactly one device matches."""
    prefixes_expr = rf"transform(sequence(1, {max_segments}), n -> substring_index(unresolved, '|', n))"
    prefixes = lines.selectExpr(
        "*", f"explode(array_distinct({prefixes_expr})) AS token"
    )
    candidates = join_skewed(prefixes, legend.toDF("token", "above"), ["token"], "left")
    unique_match_expr = (
        "IF(count(above) = 1, max_by(struct(above, token), above), NULL) AS fit"
    )
    return (
        candidates.groupBy(lines.columns)
        .agg(F.expr(unique_match_expr))
        .selectExpr(
            "id",
            "house_id",
            "array_compact(array_append(path, fit.above)) AS path",
            "coalesce(substr(unresolved, length(fit.token) + 2), unresolved) AS unresolved",
        )
    )


def _trace_household_paths(lines: DataFrame) -> DataFrame:
    """Return each household line with its `upstream_path` and any `problem` found at `stop_id`.

    Only an id's first line represents the device. Other lines are traversed with a null id so they
    cannot be parents, and their paths are then truncated where their own id appears.
    """
    cleaned = clean_lines(lines).withColumnRenamed("id", "own_id")
    first_lines = (
        lines.filter("id <> ''").groupBy("id").agg(F.expr("min(line_no) AS line_no"))
    )
    nodes = cleaned.join(first_lines, "line_no", "left")
    nodes = nodes.withColumn("token", device_token("id", "device_type")).drop(
        "device_type"
    )
    household_paths = households(with_paths(nodes, carry="token")).withColumns(
        {
            "own_place": F.expr("nullif(int(array_position(path, own_id)), 0)"),
            "ends_in_loop": ends_in_loop(),
        }
    )
    hop_count_expr = "coalesce(own_place - 1, size(path))"
    return household_paths.selectExpr(
        "line_no",
        "own_id AS id",
        "house_id",
        "gnis_id",
        "latitude",
        "longitude",
        "node_number",
        f"array_join(slice(carried, 2, {hop_count_expr}), '|') AS upstream_path",
        "IF(own_place IS NULL, stop_id, own_id) AS stop_id",
        """CASE WHEN ends_in_loop OR own_place IS NOT NULL THEN 'loop'
            WHEN stop_id IS NOT NULL THEN 'unknown_id' END AS problem""",
    )
