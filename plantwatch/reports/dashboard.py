"""Queries behind the map dashboard: device lookups, ancestors and descendants, routes and charts.

Hierarchy queries use the stored `path` arrays, so a subtree of any depth takes one scan instead of
a query per level. User-supplied ids are only compared as values, never interpolated into SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions.rules import map_colour
from plantwatch.functions.text import empty_if_null, format_decimal, trim_blanks
from plantwatch.operators.keyed import join_skewed, filter_by_keys, get_top_n_per_key
from plantwatch.schemas import LOOKUP_COLUMNS, READING_COLUMNS

MAX_ROUTES = 300

# The path is null for a flagged id with no matching device.
_LINEAGE_EXPR = "concat(array(id), coalesce(path, array()))"
_DISPLAY_COLUMNS = (
    "id",
    "device_type",
    "gnis_id",
    "latitude",
    "longitude",
    "house_id",
    "node_number",
    "node_path",
    "mer_flag",
)
_OVERVIEW_SQL = """
    SELECT table_name, group_name, count(*) AS entries, count(mer_flag) AS rated,
        count_if(mer_flag = 1) AS red
    FROM (
        SELECT 'lookup' AS table_name, device_type AS group_name, mer_flag
        FROM IDENTIFIER(:database || '.lookup')
        UNION ALL
        SELECT 'household', node, mer_flag FROM IDENTIFIER(:database || '.household_info'))
    GROUP BY ALL
"""


def resolve_requests(lookup: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join each request to its lookup row, with `found` indicating whether the id matched."""
    keyed_lookup = lookup.selectExpr("id AS device_id", *LOOKUP_COLUMNS)
    joined = join_skewed(requests, keyed_lookup, ["device_id"], "left")
    return joined.selectExpr("request_id", "id IS NOT NULL AS found", *LOOKUP_COLUMNS)


def answer_request(lookup: DataFrame, device_id: str) -> DataFrame:
    """Run `resolve_requests` for a single id, pushing the id filter down to the file scan."""
    return resolve_requests(
        lookup.filter(F.col("id") == device_id), _build_request(lookup, device_id)
    )


def prepare_device_request(
    lookup: DataFrame, device_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return the inputs needed to draw one device's routes or map.

    These are the lookup rows of the device, its ancestors and descendants, and a one-row request.
    """
    is_related = F.col("id").isin(
        _collect_lineage(lookup, device_id)
    ) | F.array_contains("path", device_id)
    return lookup.filter(is_related), _build_request(lookup, device_id)


def get_related_devices(lookup: DataFrame, requests: DataFrame) -> DataFrame:
    """Return display rows for each requested device and all its ancestors and descendants."""
    lineages = _explode_lineages(lookup, requests).selectExpr(
        "selected_id",
        "IF(step = 0, 'self', 'ancestor') AS relation",
        "step AS hops",
        "id",
    )
    descendants = _find_requested_descendants(lookup, requests).selectExpr(
        "selected_id", "'descendant' AS relation", "hops", "id"
    )
    return _select_display_columns(
        join_skewed(
            lineages.union(descendants), lookup.select(*_DISPLAY_COLUMNS), ["id"]
        )
    )


def explore_device(lookup: DataFrame, device_id: str) -> DataFrame:
    """Return the `get_related_devices` result for a single id without shuffling the table."""
    return get_ancestors(lookup, device_id).union(get_descendants(lookup, device_id))


def get_ancestors(lookup: DataFrame, device_id: str) -> DataFrame:
    """Return a device and its ancestors, or no rows if the id is unknown."""
    lineage = _collect_lineage(lookup, device_id)
    hops = F.array_position(F.lit(lineage), F.col("id")).cast("int") - 1
    relation_columns = {
        "selected_id": F.lit(device_id),
        "relation": F.when(hops == 0, "self").otherwise("ancestor"),
        "hops": hops,
    }
    return _select_display_columns(
        lookup.filter(F.col("id").isin(lineage)).withColumns(relation_columns)
    )


def get_descendants(lookup: DataFrame, device_id: str) -> DataFrame:
    """Return the devices whose path contains `device_id`."""
    relation_columns = {
        "selected_id": F.lit(device_id),
        "relation": F.lit("descendant"),
        "hops": F.array_position("path", device_id).cast("int"),
    }
    return _select_display_columns(
        lookup.filter(F.array_contains("path", device_id)).withColumns(relation_columns)
    )


def get_children(
    devices: DataFrame, flags: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the direct children of the requested ids, with their flags and colours."""
    parent_ids = requests.filter("device_id <> ''").selectExpr(
        "device_id AS upstream_device_id"
    )
    return (
        filter_by_keys(devices, parent_ids)
        .join(flags, "id", "left")
        .select(
            "id",
            "upstream_device_id",
            "device_type",
            "house_id",
            "mer_flag",
            map_colour(),
        )
    )


def routes_to_root(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the route points from each requested device (step 0) up to its root."""
    return _with_position(_explode_lineages(devices, requests), devices)


def routes_from_below(
    devices: DataFrame, requests: DataFrame, max_routes: int = MAX_ROUTES
) -> DataFrame:
    """Return route points to each requested device from its first `max_routes` descendants by id."""
    descendants = _find_requested_descendants(devices, requests).select(
        "selected_id", "id", "hops"
    )
    route_starts = get_top_n_per_key(descendants, ["selected_id"], ["id"], max_routes)
    # Force a sort-merge join: Spark estimates an array's size as one element, so it would
    # otherwise broadcast far too much path data.
    paths = devices.select("id", "path").hint("merge")
    points = join_skewed(route_starts, paths, ["id"]).selectExpr(
        "selected_id",
        "id AS descendant_id",
        f"posexplode(slice({_LINEAGE_EXPR}, 1, hops + 1)) AS (step, id)",
    )
    return _with_position(points, devices)


def subtree_edges(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per edge in each requested device's subtree, with its endpoint coordinates."""
    endpoint_exprs = {
        role: [
            f"id AS {role}_id",
            f"latitude AS {role}_latitude",
            f"longitude AS {role}_longitude",
        ]
        for role in ("child", "parent")
    }
    children = devices.selectExpr(
        *endpoint_exprs["child"], "get(path, 0) AS parent_id", "path"
    )
    edges = join_skewed(
        children, devices.selectExpr(*endpoint_exprs["parent"]), ["parent_id"]
    )
    return _find_requested_descendants(edges, requests).select(
        "selected_id",
        "child_id",
        "parent_id",
        "child_latitude",
        "child_longitude",
        "parent_latitude",
        "parent_longitude",
    )


def map_lines(lookup: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each requested device's polylines: a dashed one to its root and one per subtree edge."""
    point = F.struct("id", "latitude", "longitude", map_colour())
    points = lookup.select("id", point.alias("point"))
    root_lines = (
        join_skewed(_explode_lineages(lookup, requests), points, ["id"])
        .groupBy("selected_id")
        .agg(
            F.expr("true AS dashed"),
            F.expr("sort_array(collect_list(struct(step, point))).point AS points"),
        )
    )
    children = lookup.select(point.alias("start"), F.expr("get(path, 0) AS id"), "path")
    edges = join_skewed(_find_requested_descendants(children, requests), points, ["id"])
    subtree_lines = edges.selectExpr("selected_id", "false", "array(start, point)")
    return root_lines.union(subtree_lines).selectExpr(
        "selected_id",
        "points[0].id AS start_id",
        "dashed",
        "points.id AS point_ids",
        "points.latitude AS latitudes",
        "points.longitude AS longitudes",
        "points.colour AS colours",
    )


def summarize_flags(spark: SparkSession, database: str) -> DataFrame:
    """Count total, rated and red rows in `lookup` by device type and `household_info` by node."""
    return spark.sql(_OVERVIEW_SQL, {"database": database})


def get_first_flagged(lookup: DataFrame, row_limit: int = 10) -> DataFrame:
    """Return the first `row_limit` red devices ordered by id, with their locations."""
    red_devices = lookup.filter("mer_flag = 1").select(
        "id", "device_type", "latitude", "longitude", "house_id", "mer_flag"
    )
    return red_devices.orderBy("id").limit(row_limit)


def compute_type_shares(lookup: DataFrame) -> DataFrame:
    """Count the `devices` of each type and compute their `share` of the total."""
    counts = lookup.groupBy("device_type").agg(F.expr("count(*) AS devices"))
    return counts.withColumn(
        "share", F.col("devices") / counts.agg(F.sum("devices")).scalar()
    )


def count_modems_per_node(household_info: DataFrame) -> DataFrame:
    """Count the household table's modems per node, in total and flagged by each fault rule."""
    return household_info.groupBy("node").agg(
        F.expr("count(*) AS modems"),
        F.expr("sum(mer_flag) AS red"),
        F.expr("sum(inhome_wiring_flag) AS bad_wiring"),
    )


def get_household_page(household_info: DataFrame, row_limit: int = 100) -> DataFrame:
    """Return the first `row_limit` rows of the household table, ordered by modem address."""
    return (
        household_info.select(*READING_COLUMNS).orderBy("equip_addr").limit(row_limit)
    )


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to a trimmed string, replacing nulls with '', for a table widget."""
    positional_df = df.toDF(*[f"c{position}" for position in range(len(df.columns))])
    string_columns = [
        (
            format_decimal(name, dtype)
            if dtype in ("float", "double")
            else F.col(name).cast("string")
        )
        for name, dtype in positional_df.dtypes
    ]
    trimmed = [trim_blanks(empty_if_null(column)) for column in string_columns]
    return positional_df.select(*trimmed).toDF(*df.columns)


def _build_request(lookup: DataFrame, device_id: str) -> DataFrame:
    request = lookup.sparkSession.range(1, numPartitions=1).toDF("request_id")
    return request.withColumn("device_id", F.lit(device_id))


def _collect_lineage(lookup: DataFrame, device_id: str) -> list[str]:
    """Collect an id and its ancestor ids to the driver so a filter on them can be pushed down."""
    paths = (
        lookup.filter(F.col("id") == device_id)
        .filter("path IS NOT NULL")
        .select("path")
    )
    return [
        device_id,
        *(ancestor_id for row in paths.collect() for ancestor_id in row.path),
    ]


def _explode_lineages(devices: DataFrame, requests: DataFrame) -> DataFrame:
    selected = filter_by_keys(devices, requests.selectExpr("device_id AS id"))
    return selected.selectExpr(
        "id AS selected_id", f"posexplode({_LINEAGE_EXPR}) AS (step, id)"
    )


def _find_requested_descendants(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each row once per requested ancestor (`selected_id`), with its distance in `hops`."""
    exploded_paths = devices.selectExpr(
        "*", "posexplode(path) AS (position, selected_id)"
    ).drop("path")
    descendants = filter_by_keys(
        exploded_paths, requests.selectExpr("device_id AS selected_id")
    )
    return descendants.selectExpr("*", "position + 1 AS hops")


def _with_position(points: DataFrame, devices: DataFrame) -> DataFrame:
    return join_skewed(points, devices.select("id", "latitude", "longitude"), ["id"])


def _select_display_columns(related: DataFrame) -> DataFrame:
    return related.select(
        "selected_id", "relation", "hops", *_DISPLAY_COLUMNS, map_colour()
    )
