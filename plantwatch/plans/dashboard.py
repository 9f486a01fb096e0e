"""Dashboard queries, run for all device ids that users have entered in its form."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators.devices import with_coordinates
from plantwatch.operators.keyed import get_latest_per_key
from plantwatch.operators.lookup import build_lookup
from plantwatch.operators.paths import LINK_COLUMNS, with_paths
from plantwatch.plans.inputs import Inputs
from plantwatch.reports import dashboard


def device_explorer(
    spark: SparkSession, data_dir: str, device_id: str | None = None
) -> DataFrame:
    """Return each requested device, or just `device_id`, with its ancestors and descendants.

    One row per selected id, `relation` and related device, with the `hops` between them and the
    colour for the map.
    """
    data = Inputs(spark, data_dir)
    lookup = _load_lookup(data)
    if device_id is not None:
        return dashboard.explore_device(lookup, device_id)
    return dashboard.get_related_devices(lookup, data.table("device_requests"))


def device_point_lookup(
    spark: SparkSession, data_dir: str, device_id: str | None = None
) -> DataFrame:
    """Return the lookup row for each request, or just for `device_id`, with a `found` flag.

    Ids are matched exactly as entered, so one with extra whitespace or a leading zero is not found.
    """
    data = Inputs(spark, data_dir)
    lookup = _load_lookup(data)
    if device_id is not None:
        return dashboard.answer_request(lookup, device_id)
    return dashboard.resolve_requests(lookup, data.table("device_requests"))


def device_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct children of the requested devices.

    One row per child with its colour, for expanding the tree one level at a time.
    """
    data = Inputs(spark, data_dir)
    return dashboard.get_children(
        data.devices(), data.flags(), data.table("device_requests")
    )


def route_to_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map points from each requested device up to its root.

    One row per route and `step`, starting with the device itself at 0. Points without coordinates
    are kept.
    """
    data = Inputs(spark, data_dir)
    return dashboard.routes_to_root(
        _load_map_devices(data), data.table("device_requests")
    )


def routes_from_descendants(
    spark: SparkSession, data_dir: str, max_routes: int = dashboard.MAX_ROUTES
) -> DataFrame:
    """Return the map points up to each requested device from its first `max_routes` descendants.

    Descendants are ordered by id. The limit keeps the map legible; use `subtree_map_edges` to draw
    a whole subtree.
    """
    data = Inputs(spark, data_dir)
    requests = data.table("device_requests")
    return dashboard.routes_from_below(_load_map_devices(data), requests, max_routes)


def subtree_map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge (cable segment) in each requested device's subtree.

    One row per selected id and descendant, with the coordinates of both endpoints. Unlike with
    routes, no edge is drawn twice.
    """
    data = Inputs(spark, data_dir)
    return dashboard.subtree_edges(
        _load_map_devices(data), data.table("device_requests")
    )


def stored_device_map(
    spark: SparkSession, data_dir: str, device_id: str | None = None
) -> DataFrame:
    """Build the full map for each requested device, or just `device_id`, from the stored lookup.

    One row per map line, with its points and their colours. The export is read only to populate
    the lookup table.
    """
    data = Inputs(spark, data_dir)
    lookup = data.flagged_warehouse().lookup.read()
    if device_id is not None:
        return dashboard.map_lines(*dashboard.prepare_device_request(lookup, device_id))
    return dashboard.map_lines(lookup, data.table("device_requests"))


def flagged_devices(
    spark: SparkSession, data_dir: str, row_limit: int = 10
) -> DataFrame:
    """Return the first `row_limit` red devices in the lookup table.

    Rows are ordered by id, so the result is deterministic.
    """
    return dashboard.get_first_flagged(
        _load_lookup_without_paths(Inputs(spark, data_dir)), row_limit
    )


def device_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lookup table's devices by type, for the pie chart.

    One row per type with its `share` of all rows. Rows without a type form one null group.
    """
    return dashboard.compute_type_shares(
        _load_lookup_without_paths(Inputs(spark, data_dir))
    )


def node_modem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the household table's modems per node, for the bar chart.

    One row per node, with the number of modems flagged by each rule. A modem is counted under the
    node of its latest reading.
    """
    return dashboard.count_modems_per_node(
        _load_household_info(Inputs(spark, data_dir))
    )


def household_info_page(
    spark: SparkSession, data_dir: str, row_limit: int = 100
) -> DataFrame:
    """Return the first `row_limit` rows of the household table.

    Rows are ordered by modem address, so the result is deterministic.
    """
    return dashboard.get_household_page(
        _load_household_info(Inputs(spark, data_dir)), row_limit
    )


def _load_map_devices(data: Inputs) -> DataFrame:
    return with_paths(
        with_coordinates(data.devices()).select(*LINK_COLUMNS, "latitude", "longitude")
    )


def _load_lookup(data: Inputs) -> DataFrame:
    return build_lookup(with_coordinates(data.devices()), data.flags())


def _load_lookup_without_paths(data: Inputs) -> DataFrame:
    return with_coordinates(data.devices()).join(data.flags(), "id", "full")


def _load_household_info(data: Inputs) -> DataFrame:
    return get_latest_per_key(data.message_readings(), ["equip_addr"], ["msg_offset"])
