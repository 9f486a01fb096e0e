"""Report mismatches between readings and topology that silently degrade the rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.text import trim_blanks
from plantwatch.operators.devices import households, get_mapped_houses
from plantwatch.operators.health import HOUSE_MODEM_KEYS
from plantwatch.operators.keyed import join_skewed, get_latest_per_key, sum_columns
from plantwatch.operators.readings import filter_has_house_id


def compute_reporting_share(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the count and share of houses with at least one valid reading per topology node."""
    reporting_houses = (
        filter_has_house_id(readings)
        .select("hse_id")
        .distinct()
        .withColumn("heard", F.lit(True))
    )
    houses = (
        households(devices).selectExpr("node_number", "house_id AS hse_id").distinct()
    )
    counts = (
        join_skewed(houses, reporting_houses, ["hse_id"], "left")
        .groupBy("node_number")
        .agg(F.expr("count(*) AS houses"), F.expr("count(heard) AS reporting_houses"))
    )
    return counts.withColumn("coverage", F.expr("reporting_houses / houses"))


def find_unknown_houses(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return houses whose readings match no household, grouping null house ids into one row."""
    modems = readings.groupBy(*HOUSE_MODEM_KEYS).agg(
        F.expr("count(*) AS readings"),
        F.expr("sum(mer_flag) AS red_readings"),
        F.expr("max(poll_no) AS last_no"),
        F.expr("max_by(node, poll_no) AS node"),
    )
    unmatched_modems = join_skewed(
        modems, get_mapped_houses(devices), ["hse_id"], "left_anti"
    )
    return unmatched_modems.groupBy("hse_id").agg(
        *sum_columns("readings"),
        F.expr("count(*) AS modems"),
        *sum_columns("red_readings"),
        F.expr("max_by(node, last_no) AS last_node"),
    )


def suggest_house_ids(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Suggest unique matches for unknown house ids after trimming whitespace and leading zeros."""
    normalized_id = F.ltrim(trim_blanks("hse_id"), F.lit("0")).alias("bare_id")
    known_houses = (
        get_mapped_houses(devices)
        .groupBy(normalized_id)
        .agg(
            F.expr("min(hse_id) AS suggested_house_id"),
            F.expr("count(*) AS candidates"),
        )
    )
    unknown_houses = find_unknown_houses(filter_has_house_id(readings), devices).select(
        "*", normalized_id
    )
    return join_skewed(
        unknown_houses, known_houses.filter("candidates = 1"), ["bare_id"]
    ).select("hse_id", "suggested_house_id", "readings", "modems")


def find_misplaced_modems(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return modems whose latest reported node matches none of the nodes mapped to their house."""
    latest_readings = get_latest_per_key(readings, ["equip_addr"], ["poll_no"])
    nodes_by_house = (
        households(devices)
        .filter("node_number IS NOT NULL")
        .groupBy(F.expr("house_id AS hse_id"))
        .agg(F.expr("sort_array(collect_set(node_number)) AS nodes"))
    )
    joined = join_skewed(
        latest_readings.filter("node IS NOT NULL"), nodes_by_house, ["hse_id"]
    )
    return joined.filter(
        "NOT exists(nodes, mapped -> endswith(mapped, node))"
    ).selectExpr(
        "equip_addr", "hse_id", "node", "array_join(nodes, '|') AS mapped_nodes"
    )
