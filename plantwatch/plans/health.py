"""Plant health queries based on the poll export."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.plans.inputs import Inputs
from plantwatch.reports import health, maps


def house_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each mapped house as red or green from its modems' latest readings.

    Returns one row per house with readings. Ties count as red, so one red modem of two is enough.
    """
    inputs = Inputs(spark, data_dir)
    return health.compute_mapped_house_health(inputs.house_modems(), inputs.devices())


def upstream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up modem health to each household's first two upstream devices.

    Returns one row per device and level. A house with multiple households under the same device is
    counted once for that device.
    """
    inputs = Inputs(spark, data_dir)
    return health.compute_upstream_health(inputs.house_modems(), inputs.devices())


def health_rollup_full_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the MER and wiring flags through every level of the topology.

    Returns one row per device with modems in its subtree. Modems are weighted equally regardless
    of depth.
    """
    inputs = Inputs(spark, data_dir)
    return health.compute_tree_health(inputs.house_modems(), inputs.devices())


def health_rollup_by_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag devices bottom-up by a majority vote of their direct children.

    Each child has one vote, so a single large building cannot dominate the result. Devices in a
    cycle have no root and are excluded.
    """
    inputs = Inputs(spark, data_dir)
    return health.compute_health_by_vote(inputs.house_modems(), inputs.devices())


def fault_root_causes(
    spark: SparkSession, data_dir: str, min_houses: int = 3
) -> DataFrame:
    """Find the most upstream red devices, where repairs should start.

    Faults propagate downstream, so each row also represents the device's red descendants, counted
    in `suspects_below`. Devices with fewer than `min_houses` houses are excluded as inconclusive.
    """
    inputs = Inputs(spark, data_dir)
    return health.find_root_causes(inputs.house_modems(), inputs.devices(), min_houses)


def house_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reporting household's fault, if any, as a plant, wiring or modem issue.

    Used to dispatch the right technician. If the neighbours on the same feeder are also mostly red,
    the `cause` is the plant.
    """
    inputs = Inputs(spark, data_dir)
    return health.triage_households(inputs.house_modems(), inputs.devices())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices that would be red under different SNR and red percentage thresholds.

    Returns one row per SNR threshold, red percentage and level, to assess the impact of a rule
    change before applying it.
    """
    inputs = Inputs(spark, data_dir)
    return health.sweep_thresholds(inputs.house_modems(), inputs.devices())


def device_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day health snapshots for each first-level device.

    Returns one row per device and day with readings. A modem's last flag is carried forward when it
    does not report, and late-arriving rows are attributed to their poll date.
    """
    inputs = Inputs(spark, data_dir)
    return health.compute_daily_feeder_health(inputs.poll_readings(), inputs.devices())


def amplifier_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal quality by the number of amplifiers upstream of a household.

    Each amplifier adds noise. Returns one row per cascade depth to show where the signal degrades.
    """
    inputs = Inputs(spark, data_dir)
    return health.compute_health_by_cascade(inputs.house_modems(), inputs.devices())


def modem_peer_comparison(
    spark: SparkSession, data_dir: str, gap_db: float = 3.0
) -> DataFrame:
    """Find modems whose SNR is at least `gap_db` below the median for their tap.

    This can detect a faulty drop cable while the modem is still green.
    """
    inputs = Inputs(spark, data_dir)
    return health.find_low_snr_outliers(inputs.house_modems(), inputs.devices(), gap_db)


def health_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate household health into map grid cells at three zoom levels.

    Returns one row per zoom level and cell, for maps zoomed out too far to show each household.
    """
    inputs = Inputs(spark, data_dir)
    return maps.build_health_grid(inputs.house_modems(), inputs.devices())


def red_household_clusters(
    spark: SparkSession, data_dir: str, radius_metres: float = 100.0
) -> DataFrame:
    """Cluster red households by geographic proximity.

    Returns one row per red household with valid coordinates. Clustering uses location only, so it
    also detects faults masked by an incorrect topology.
    """
    inputs = Inputs(spark, data_dir)
    return maps.cluster_red_households(
        inputs.house_modems(), inputs.devices(), radius_metres
    )
