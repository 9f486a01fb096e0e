"""Roll up the latest reading of each modem into health counts per house and device.

A house modem is a (house, modem) pair, so a modem that has moved counts in both houses. Modems
are always aggregated by house before the topology join to avoid skew: a bulk site with a third of
all readings enters the join as a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.rules import health_flag
from plantwatch.operators.devices import households
from plantwatch.operators.keyed import join_skewed, get_latest_per_key, sum_columns
from plantwatch.operators.paths import (
    LINK_COLUMNS,
    with_feeder,
    with_paths,
    with_two_upstream,
)
from plantwatch.operators.readings import filter_has_house_id
from plantwatch.schemas import SNR_COLUMN

HOUSE_MODEM_KEYS = ("hse_id", "equip_addr")
DEVICE_LEVEL_KEYS = ("device_id", "topology_level")
LEVELS = (0, 1, 2)

MODEM_FLAGS_DDL = "hse_id string, equip_addr string, msg_offset bigint, mer_flag int"
HOUSE_LINKS_DDL = "hse_id string, device_id string, topology_level int"
DEVICE_COUNTS_DDL = "device_id string, topology_level int, modems bigint, red bigint"


def house_modems(readings: DataFrame, order: str) -> DataFrame:
    """Return the SNR and both flags of each house modem's latest reading by the `order` column."""
    projected = filter_has_house_id(readings).select(
        *HOUSE_MODEM_KEYS, order, SNR_COLUMN, "inhome_wiring_flag", "mer_flag"
    )
    return get_latest_per_key(projected, HOUSE_MODEM_KEYS, [order])


def compute_house_counts(modems: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count total and red modems per house, along with any `extra_aggs`."""
    counts = [F.expr("count(*) AS modems"), F.expr("sum(mer_flag) AS red")]
    return modems.groupBy("hse_id").agg(*counts, *extra_aggs)


def compute_house_deltas(stored_flags: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the `modems` and `red` deltas per house from `readings`, omitting unchanged houses.

    Both inputs have one row per house modem. Readings older than the stored one are ignored.
    """
    previous = stored_flags.selectExpr(
        *HOUSE_MODEM_KEYS, "msg_offset AS old_offset", "mer_flag AS old_flag"
    )
    joined = readings.join(previous, list(HOUSE_MODEM_KEYS), "left")
    deltas = (
        joined.filter("old_offset IS NULL OR old_offset < msg_offset")
        .groupBy("hse_id")
        .agg(
            F.expr("count_if(old_flag IS NULL) AS modems"),
            F.expr("sum(mer_flag - coalesce(old_flag, 0)) AS red"),
        )
    )
    return deltas.filter("modems <> 0 OR red <> 0")


def with_health_flag(counts: DataFrame) -> DataFrame:
    """Add `mer_flag` to rows that have `modems` and `red`."""
    return counts.withColumn("mer_flag", health_flag())


def build_house_links(devices: DataFrame, levels: Sequence[int] = LEVELS) -> DataFrame:
    """Map each house to its households (level 0) and their two nearest upstream devices.

    Links are deduplicated, so a house with several households on one tap links to it only once.
    """
    id_columns = ("id", "feeder_id", "second_id")
    with_upstream = with_two_upstream if max(levels) > 1 else with_feeder
    level_structs = ", ".join(
        f"struct({id_columns[level]} AS device_id, {level} AS topology_level)"
        for level in levels
    )
    links = with_upstream(households(devices), devices).selectExpr(
        "house_id AS hse_id", f"inline(array({level_structs}))"
    )
    return links.filter("device_id IS NOT NULL").distinct()


def build_house_links_from_paths(device_paths: DataFrame) -> DataFrame:
    """Like `build_house_links`, but use the existing `path` column to avoid joins."""
    nearest_ids = f"concat(array(id), slice(path, 1, {max(LEVELS)}))"
    links = households(device_paths).selectExpr(
        "house_id AS hse_id",
        f"posexplode({nearest_ids}) AS (topology_level, device_id)",
    )
    return (
        links.filter("device_id IS NOT NULL")
        .select("hse_id", *DEVICE_LEVEL_KEYS)
        .distinct()
    )


def get_primary_households(devices: DataFrame) -> DataFrame:
    """Return each house's last-listed household and its feeder (null if it has none)."""
    candidates = households(devices).select(
        "house_id", "line_no", "id", "upstream_device_id"
    )
    return with_feeder(
        get_latest_per_key(candidates, ["house_id"], ["line_no"]), devices
    ).selectExpr("house_id AS hse_id", "id AS household_id", "feeder_id", "feeder_type")


def compute_level_totals(links: DataFrame, houses: DataFrame) -> DataFrame:
    """Count `houses` and sum each of their count columns per device and level."""
    count_columns = [name for name in houses.columns if name != "hse_id"]
    grouped = join_skewed(links, houses, ["hse_id"]).groupBy(*DEVICE_LEVEL_KEYS)
    return grouped.agg(F.expr("count(*) AS houses"), *sum_columns(*count_columns))


def with_house_values(devices: DataFrame, houses: DataFrame) -> DataFrame:
    """Left join `devices` to `houses` on the house id."""
    return join_skewed(
        devices, houses.withColumnRenamed("hse_id", "house_id"), ["house_id"], "left"
    )


def find_shared_houses(devices: DataFrame) -> DataFrame:
    """Return the ids of houses with multiple households, as both `hse_id` and `shared_house`."""
    shared = households(devices).groupBy("house_id").count().filter("count > 1")
    return shared.selectExpr("house_id AS hse_id", "house_id AS shared_house")


def prepare_tree_rollup(devices: DataFrame, houses: DataFrame) -> DataFrame:
    """Add each device's path and its own house's counts, as input for `compute_tree_totals`."""
    house_counts = houses.selectExpr("*", "1L AS houses").join(
        find_shared_houses(devices), "hse_id", "left"
    )
    return with_paths(
        with_house_values(devices.select(*LINK_COLUMNS, "house_id"), house_counts)
    )


def compute_tree_totals(device_paths: DataFrame, *count_columns: str) -> DataFrame:
    """Sum `count_columns` over all houses at or below each device, at any depth.

    Only the rare houses with multiple households can be double-counted, so only they keep their
    id through the shuffle for deduplication; all others are summed map-side.
    """
    exploded = device_paths.filter("houses IS NOT NULL").selectExpr(
        "explode(line) AS device_id", "shared_house", *count_columns
    )
    dedup_aggs = [
        F.expr(f"IF(shared_house IS NULL, sum({name}), max({name})) AS {name}")
        for name in count_columns
    ]
    subtotals = exploded.groupBy("device_id", "shared_house").agg(*dedup_aggs)
    return subtotals.groupBy("device_id").agg(*sum_columns(*count_columns))
