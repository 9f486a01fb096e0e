"""Structure and data quality reports for the device tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.geo import great_circle_metres, has_valid_coordinates
from plantwatch.operators.devices import (
    clean_lines,
    households,
    get_lines_without_id,
    with_coordinates,
)
from plantwatch.operators.health import find_shared_houses, with_house_values
from plantwatch.operators.keyed import join_skewed, sum_columns
from plantwatch.operators.paths import LINK_COLUMNS, ends_in_loop, with_paths
from plantwatch.schemas import DEVICE_FIELDS

_DEVICE_ISSUES = {
    "dangling_upstream": "upstream_device_id IS NOT NULL AND upstream_known IS NULL",
    "own_upstream": "upstream_device_id = id",
    "unconnected_household": "house_id IS NOT NULL AND upstream_device_id IS NULL",
    "shared_house": "shared_house IS NOT NULL",
    "not_located": "NOT located",
}


def get_household_levels(devices: DataFrame) -> DataFrame:
    """Return each household's device at every level: itself at level 0, then its ancestors."""
    device_paths = with_paths(
        devices.select(*LINK_COLUMNS, "house_id", "device_type"), carry="device_type"
    )
    levels = households(device_paths).selectExpr(
        "*", "posexplode(line) AS (topology_level, device_id)"
    )
    return levels.selectExpr(
        "id AS household_id",
        "topology_level",
        "house_id",
        "device_id",
        "carried[topology_level] AS device_type",
    )


def compute_subtree_sizes(devices: DataFrame) -> DataFrame:
    """Compute each device's depth and the size and height of its subtree."""
    enriched = with_house_values(
        devices.select(*LINK_COLUMNS, "house_id"), find_shared_houses(devices)
    )
    exploded_lineages = with_paths(enriched).selectExpr(
        "posexplode(line) AS (hops, id)",
        "size(line) - 1 AS depth",
        "house_id IS NOT NULL AS is_household",
        "shared_house",
    )
    # Only houses with multiple households can be double-counted, so each gets its own group.
    # All other houses are aggregated together.
    partial_counts = exploded_lineages.groupBy("id", "shared_house").agg(
        F.expr("max(IF(hops = 0, depth, 0)) AS depth"),
        F.expr("count_if(hops = 1) AS children"),
        F.expr("count_if(hops > 0) AS descendants"),
        F.expr("count_if(hops > 0 AND is_household) AS households"),
        F.expr("max(hops) AS height"),
    )
    return partial_counts.groupBy("id").agg(
        F.expr("max(depth) AS depth"),
        *sum_columns("children", "descendants", "households"),
        F.expr(
            "sum(IF(shared_house IS NULL, households, least(households, 1))) AS houses"
        ),
        F.expr("max(height) AS height"),
    )


def audit_topology(lines: DataFrame, devices: DataFrame) -> DataFrame:
    """Run data quality checks on the topology export, returning one row per line and `issue`."""
    lines = clean_lines(lines)
    missing_id_issues = get_lines_without_id(lines).selectExpr(
        "line_no", "'no_id' AS issue", "id"
    )

    fields_expr = f"struct({', '.join(DEVICE_FIELDS)})"
    latest = devices.selectExpr(
        "id", "line_no AS final_no", f"{fields_expr} AS final_fields"
    )
    superseded = join_skewed(lines.filter("id IS NOT NULL"), latest, ["id"]).filter(
        "line_no < final_no"
    )
    superseded = superseded.selectExpr(
        "line_no",
        f"IF({fields_expr} <=> final_fields, 'repeated_line', 'conflicting_line')",
        "id",
    )

    known_ids = devices.selectExpr("id AS upstream_device_id", "true AS upstream_known")
    enriched = with_house_values(devices, find_shared_houses(devices))
    enriched = join_skewed(enriched, known_ids, ["upstream_device_id"], "left")
    enriched = with_coordinates(enriched).withColumn("located", has_valid_coordinates())
    checks_sql = ", ".join(
        f"IF({condition}, '{issue}', NULL)"
        for issue, condition in _DEVICE_ISSUES.items()
    )
    device_issues = enriched.selectExpr(
        "line_no", f"explode(array({checks_sql})) AS issue", "id"
    )
    return missing_id_issues.union(superseded).union(
        device_issues.filter("issue IS NOT NULL")
    )


def find_field_changes(devices: DataFrame, updates: DataFrame) -> DataFrame:
    """Diff `updates` against the existing devices, returning one row per device and changed field."""
    existing = devices.selectExpr("id", f"struct({', '.join(DEVICE_FIELDS)}) AS old")
    fields_sql = ", ".join(
        f"struct('{name}' AS field, old.{name} AS old_value, {name} AS new_value)"
        for name in DEVICE_FIELDS
    )
    field_values = updates.join(existing, "id", "left").selectExpr(
        "id", "old IS NULL AS is_new", f"inline(array({fields_sql}))"
    )
    return field_values.filter("NOT old_value <=> new_value")


def find_cycles(device_paths: DataFrame) -> DataFrame:
    """Find devices whose path ends in a cycle instead of a root, with details of that cycle."""
    cyclic_paths = device_paths.filter(ends_in_loop())
    cycle_entries = cyclic_paths.selectExpr(
        "id", "line", "int(array_position(line, stop_id)) AS entry"
    )
    return cycle_entries.selectExpr(
        "id",
        "array_min(slice(line, entry, size(line))) AS loop_id",
        "size(line) - entry + 1 AS loop_length",
        "entry - 1 AS hops_to_loop",
    )


def summarize_trees(devices: DataFrame) -> DataFrame:
    """Return each root's tree size and bounding box; it is `detached` unless it is an optical node."""
    device_attributes = devices.select(
        *LINK_COLUMNS, "device_type", "house_id", "latitude", "longitude"
    )
    rooted_devices = with_paths(with_coordinates(device_attributes)).filter(
        ~ends_in_loop()
    )
    bounding_box_aggs = [
        F.expr(f"{bound}(IF(located, {axis}, NULL)) AS {bound}_{axis}")
        for axis in ("latitude", "longitude")
        for bound in ("min", "max")
    ]
    tree_stats = (
        rooted_devices.withColumn("located", has_valid_coordinates())
        .groupBy(F.expr("element_at(line, -1) AS root_id"))
        .agg(
            F.expr("count(*) AS devices"),
            F.expr("count(house_id) AS households"),
            F.expr("count_if(device_type = 'amplifier') AS amplifiers"),
            F.expr("max(size(line)) - 1 AS max_depth"),
            *bounding_box_aggs,
        )
    )
    roots = rooted_devices.filter("size(line) = 1").selectExpr(
        "id AS root_id",
        "device_type AS root_type",
        "NOT device_type <=> 'optical_node' AS detached",
    )
    return roots.join(tree_stats, "root_id")


def compute_route_lengths(devices: DataFrame) -> DataFrame:
    """Compute each device's route length to its root, skipping devices without valid coordinates."""
    point = F.when(has_valid_coordinates(), F.struct("id", "latitude", "longitude"))
    points = with_coordinates(devices).select(*LINK_COLUMNS, point.alias("point"))
    device_paths = with_paths(points, carry="point")
    routes = device_paths.filter("point IS NOT NULL").selectExpr(
        "id", "array_compact(carried) AS route"
    )
    distance_expr = great_circle_metres("point", "route[greatest(step - 1, 0)]")
    leg_lengths_expr = f"transform(route, (point, step) -> {distance_expr})"
    return routes.selectExpr(
        "id",
        "element_at(route, -1).id AS end_id",
        "size(route) AS points",
        f"aggregate({leg_lengths_expr}, 0D, (total, leg) -> total + leg) AS route_metres",
    )


def find_households_below_flagged(devices: DataFrame, flags: DataFrame) -> DataFrame:
    """Find households downstream of a red device, with their nearest and topmost red ancestors."""
    device_flags = devices.join(flags, "id", "left")
    device_flags = device_flags.selectExpr(
        *LINK_COLUMNS, "house_id", "mer_flag <=> 1 AS flagged"
    )
    household_paths = households(with_paths(device_flags, carry="flagged"))
    ancestor_flags = household_paths.selectExpr(
        "*", "slice(carried, 2, size(carried)) AS flags"
    )
    return ancestor_flags.filter("array_contains(flags, true)").selectExpr(
        "id AS household_id",
        "house_id",
        "size(array_remove(flags, false)) AS flagged_above",
        "line[int(array_position(flags, true))] AS nearest_id",
        "int(array_position(flags, true)) AS nearest_hops",
        "element_at(line, -int(array_position(reverse(flags), true))) AS topmost_id",
    )
