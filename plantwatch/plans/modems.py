"""Queries for modem and node history, and for reconciling readings with the topology."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.plans.inputs import Inputs
from plantwatch.reports import coverage, modems


def telemetry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of mapped houses with at least one reading, per node.

    Houses without readings never raise a red flag, so a green node with low `coverage` may still
    be unhealthy.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.compute_reporting_share(inputs.poll_readings(), inputs.devices())


def unmapped_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find houses that are missing from the topology, whose readings are excluded from rollups.

    Returns one row per house ID, with the node from its latest reading to help locate it. Readings
    without a house ID are grouped under a null key.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.find_unknown_houses(inputs.poll_readings(), inputs.devices())


def house_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unmapped house IDs that differ from a mapped ID only by padding.

    Returns one row per correctable ID, with its suggested replacement. IDs that match multiple
    houses get no suggestion.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.suggest_house_ids(inputs.poll_readings(), inputs.devices())


def node_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find modems whose reported node does not match the topology for their house.

    Either the topology is out of date or the modem has moved. `mapped_nodes` lists the nodes
    recorded in the topology.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.find_misplaced_modems(inputs.poll_readings(), inputs.devices())


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find household rows where a late-arriving message overwrote a newer reading.

    Returns one row per affected modem, with the stored reading's lag in seconds and whether its
    flag differs from the newest reading's.
    """
    return modems.find_stale_rows(Inputs(spark, data_dir).message_readings())


def modem_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the house assignment history for modems that have moved between houses.

    A moved modem is still counted at its previous house, so this helps explain inflated counts.
    Returns one row per assignment; `valid_to` is null for the current one.
    """
    return modems.build_house_assignment_history(
        Inputs(spark, data_dir).poll_readings()
    )


def modem_red_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each modem's red episodes, with their start time, recovery time and duration.

    An episode is a run of consecutive red readings ordered by poll time. Ongoing episodes have a
    null recovery time and duration.
    """
    return modems.find_red_episodes(Inputs(spark, data_dir).poll_readings())


def node_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily signal health per node, alongside the previous day's red share.

    Returns one row per node and UTC poll date. `previous_red_share` is null if the previous day has
    no readings.
    """
    return modems.compute_daily_node_health(Inputs(spark, data_dir).poll_readings())


def worst_modems_per_node(
    spark: SparkSession, data_dir: str, min_readings: int = 5
) -> DataFrame:
    """Return the ten modems per node with the highest share of red readings.

    Used to prioritise replacements. Modems with fewer than `min_readings` readings are excluded.
    """
    return modems.rank_worst_modems(
        Inputs(spark, data_dir).poll_readings(), min_readings
    )
