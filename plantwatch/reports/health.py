"""Plant health and root cause reports. `modems` is the output of `operators.health.house_modems`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.rules import RED_RATIO_THRESHOLD, health_flag, is_mostly_red
from plantwatch.functions.times import utc_day
from plantwatch.operators.counters import (
    compute_house_counters,
    compute_modem_snapshots,
)
from plantwatch.operators.devices import households, get_mapped_houses
from plantwatch.operators.health import (
    DEVICE_LEVEL_KEYS,
    HOUSE_MODEM_KEYS,
    LEVELS,
    compute_house_counts,
    build_house_links,
    compute_level_totals,
    prepare_tree_rollup,
    compute_tree_totals,
    with_health_flag,
    with_house_values,
)
from plantwatch.operators.keyed import join_skewed, get_latest_per_key, sum_columns
from plantwatch.operators.paths import (
    LINK_COLUMNS,
    is_on_cycle,
    with_feeder,
    with_paths,
)
from plantwatch.operators.readings import filter_has_house_id, filter_has_poll_time
from plantwatch.operators.sequences import RunningSum, with_window_measures
from plantwatch.operators.timeline import count_changes, build_level_timeline
from plantwatch.operators.votes import propagate_votes
from plantwatch.schemas import SNR_COLUMN
from plantwatch.storage.scratch import materialize

SWEPT_SNR_LIMITS = tuple(range(28, 37))
SWEPT_RED_PERCENTS = (25, 50, 75)


def compute_mapped_house_health(modems: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the modem counts and health flag for each house present in the topology."""
    return with_health_flag(
        _filter_mapped_houses(compute_house_counts(modems), devices)
    )


def compute_upstream_health(modems: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute counts and health flags for devices one and two levels upstream of households."""
    totals = compute_level_totals(
        build_house_links(devices, (1, 2)), compute_house_counts(modems)
    )
    totals_with_type = totals.join(
        devices.selectExpr("id AS device_id", "device_type"), "device_id"
    )
    return with_health_flag(
        totals_with_type.select(
            *DEVICE_LEVEL_KEYS, "device_type", "houses", "modems", "red"
        )
    )


def compute_tree_health(modems: DataFrame, devices: DataFrame) -> DataFrame:
    """Roll up both fault counts over each device's downstream modems and add its health flag."""
    rollup_input = prepare_tree_rollup(devices, _count_house_faults(modems))
    return with_health_flag(
        compute_tree_totals(rollup_input, "houses", "modems", "red", "bad_wiring")
    )


def compute_health_by_vote(modems: DataFrame, devices: DataFrame) -> DataFrame:
    """Flag each device by an unweighted vote of its own house and its direct children."""
    house_votes = compute_house_counts(modems).select(
        "hse_id", is_mostly_red().alias("votes_red")
    )
    device_paths = with_paths(
        with_house_values(devices.select(*LINK_COLUMNS, "house_id"), house_votes)
    )
    cycle_entry_expr = "nullif(int(array_position(line, stop_id)), 0)"
    forest = device_paths.filter(~is_on_cycle()).selectExpr(
        "id",
        f"coalesce(slice(line, 1, {cycle_entry_expr} - 1), line) AS line",
        "bigint(votes_red IS NOT NULL) AS voters",
        "bigint(votes_red IS TRUE) AS red_voters",
    )
    votes = propagate_votes(forest).withColumnRenamed("id", "device_id")
    return votes.withColumn("mer_flag", health_flag("red_voters", "voters"))


def find_root_causes(
    modems: DataFrame,
    devices: DataFrame,
    min_houses: int = 3,
    min_share: float = RED_RATIO_THRESHOLD,
) -> DataFrame:
    """Find the topmost red devices serving at least `min_houses`, so each fault is reported once."""
    count_columns = ("houses", "modems", "red")
    rollup_input = prepare_tree_rollup(devices, compute_house_counts(modems))
    eligible = compute_tree_totals(rollup_input, *count_columns).filter(
        f"houses >= {min_houses:d}"
    )
    red_devices = eligible.filter(F.col("red") / F.col("modems") >= min_share)
    lineages = rollup_input.filter(~is_on_cycle()).selectExpr("id AS device_id", "line")
    suspects = materialize(lineages.hint("merge").join(red_devices, "device_id"))

    exploded_lineages = suspects.selectExpr(
        "device_id AS suspect_id", "posexplode(line) AS (hops, device_id)"
    )
    candidate_causes = join_skewed(
        exploded_lineages, suspects.select("device_id"), ["device_id"], "left_semi"
    )
    root_causes = get_latest_per_key(
        candidate_causes, ["suspect_id"], ["hops"]
    ).groupBy("device_id")
    return (
        root_causes.agg(F.expr("count(*) - 1 AS suspects_below"))
        .join(suspects, "device_id")
        .join(devices.selectExpr("id AS device_id", "device_type"), "device_id")
        .select("device_id", "device_type", *count_columns, "suspects_below")
    )


def triage_households(modems: DataFrame, devices: DataFrame) -> DataFrame:
    """Classify each reporting household's fault cause as plant, wiring, modem or none."""
    households_df = with_feeder(households(devices), devices).selectExpr(
        "id AS household_id", "house_id AS hse_id", "feeder_id"
    )
    households_df = materialize(
        join_skewed(households_df, _count_house_faults(modems), ["hse_id"])
    )
    feeder_houses = households_df.filter("feeder_id IS NOT NULL").select(
        "feeder_id", "hse_id", "modems", "red"
    )
    feeder_totals = (
        feeder_houses.distinct()
        .groupBy("feeder_id")
        .agg(F.expr("sum(modems) AS feeder_modems"), F.expr("sum(red) AS feeder_red"))
    )
    neighbour_counts = join_skewed(
        households_df, feeder_totals, ["feeder_id"], "left"
    ).selectExpr(
        "*",
        "hse_id AS house_id",
        "coalesce(feeder_modems - modems, 0) AS neighbour_modems",
        "coalesce(feeder_red - red, 0) AS neighbour_red",
    )
    neighbours_red = is_mostly_red("neighbour_red", "neighbour_modems")
    cause = (
        F.when(F.expr("red > 0 AND neighbour_modems > 0") & neighbours_red, "plant")
        .when(F.expr("bad_wiring > 0"), "wiring")
        .when(F.expr("red > 0"), "modem")
        .otherwise("none")
    )
    return neighbour_counts.withColumn("cause", cause).select(
        "household_id",
        "house_id",
        "feeder_id",
        "neighbour_modems",
        "neighbour_red",
        "cause",
    )


def sweep_thresholds(
    modems: DataFrame,
    devices: DataFrame,
    snr_limits: Sequence[int] = SWEPT_SNR_LIMITS,
    red_percents: Sequence[int] = SWEPT_RED_PERCENTS,
) -> DataFrame:
    """Count the devices that would be red at each level for each pair of thresholds.

    All thresholds share a single rollup as separate columns and are unpivoted only at the end.
    """
    low_snr_aggs = [
        F.expr(f"count_if({SNR_COLUMN} < {limit:d}) AS below_{i}")
        for i, limit in enumerate(snr_limits)
    ]
    house_counts = modems.groupBy("hse_id").agg(
        F.expr("count(*) AS modems"), *low_snr_aggs
    )
    all_levels = modems.sparkSession.range(len(LEVELS), numPartitions=1)
    totals = compute_level_totals(build_house_links(devices), house_counts).unionByName(
        all_levels.selectExpr("int(id) AS topology_level"), allowMissingColumns=True
    )
    outcomes_sql = ", ".join(
        f"struct({limit:d} AS snr_limit, {percent:d} AS red_percent,"
        f" count_if(100 * below_{i} >= {percent:d} * modems) AS red_devices)"
        for i, limit in enumerate(snr_limits)
        for percent in red_percents
    )
    per_level = totals.groupBy("topology_level").agg(
        F.expr("count(device_id) AS devices"),
        F.expr(f"array({outcomes_sql}) AS outcomes"),
    )
    return per_level.selectExpr("*", "inline(outcomes)").select(
        "snr_limit", "red_percent", "topology_level", "devices", "red_devices"
    )


def compute_daily_feeder_health(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each first-level device's end-of-day health for every day it has readings."""
    dated_readings = filter_has_poll_time(filter_has_house_id(readings)).select(
        *HOUSE_MODEM_KEYS,
        utc_day("poll_time").alias("poll_day"),
        "poll_time",
        "poll_no",
        "mer_flag",
    )
    latest_per_day = get_latest_per_key(
        dated_readings, [*HOUSE_MODEM_KEYS, "poll_day"], ["poll_time", "poll_no"]
    )
    changes = count_changes(latest_per_day, period="poll_day", order="poll_day")
    daily_totals = build_level_timeline(
        changes, build_house_links(devices, (1,)), "poll_day"
    )
    return with_health_flag(
        daily_totals.select("device_id", "poll_day", "modems", "red")
    )


def compute_health_by_cascade(modems: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate signal quality by the number of amplifiers between a household and its root."""
    amplifier_flags = devices.selectExpr(
        *LINK_COLUMNS, "house_id", "device_type <=> 'amplifier' AS amplifies"
    )
    cascades = (
        households(with_paths(amplifier_flags, carry="amplifies"))
        .groupBy(
            F.expr("size(array_remove(carried, false)) - int(amplifies) AS amplifiers"),
            F.expr("house_id AS hse_id"),
        )
        .agg(F.expr("count(*) AS households"))
    )
    house_totals = compute_house_counts(modems, F.expr(f"sum({SNR_COLUMN}) AS snr_sum"))
    return (
        join_skewed(cascades, house_totals, ["hse_id"], "left")
        .groupBy("amplifiers")
        .agg(
            *sum_columns("households", "modems", "red"),
            F.expr("sum(snr_sum) / sum(modems) AS mean_snr"),
        )
        .fillna({"modems": 0, "red": 0})
    )


def find_low_snr_outliers(
    modems: DataFrame, devices: DataFrame, gap_db: float = 3.0
) -> DataFrame:
    """Find modems at least `gap_db` below their feeder's median SNR, on feeders with 3+ modems.

    The exact median is computed from a cumulative histogram of each feeder's SNR values, so no
    task has to hold all of a feeder's modems.
    """
    links = build_house_links(devices, (1,)).selectExpr(
        "hse_id", "device_id AS feeder_id"
    )
    peers = join_skewed(modems, links, ["hse_id"]).selectExpr(
        "feeder_id", *HOUSE_MODEM_KEYS, f"{SNR_COLUMN} AS snr"
    )
    peers = materialize(peers)
    histogram = peers.groupBy("feeder_id", "snr").agg(F.expr("count(*) AS ties"))
    ranked = with_window_measures(
        histogram, ["feeder_id"], ["snr"], {"last_rank": RunningSum("ties")}
    )
    peer_counts = (
        peers.groupBy("feeder_id").agg(F.expr("count(*) AS peers")).filter("peers >= 3")
    )
    median_bins = join_skewed(ranked, peer_counts, ["feeder_id"]).filter(
        "2 * last_rank >= peers AND 2 * (last_rank - ties) <= peers"
    )
    medians = median_bins.groupBy("feeder_id", "peers").agg(
        F.expr("avg(snr) AS median_snr")
    )
    peers_with_median = join_skewed(
        peers, medians.select("feeder_id", "median_snr", "peers"), ["feeder_id"]
    )
    return peers_with_median.filter(F.expr("median_snr - snr") >= gap_db)


def detect_counter_drift(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Find mapped houses whose incremental counter and exact count yield different health flags."""
    house_counters = _filter_mapped_houses(
        compute_house_counters(compute_modem_snapshots(readings)), devices
    )
    house_flags = house_counters.select(
        "hse_id",
        "modems",
        "exact_red",
        F.expr("red AS incremental_red"),
        health_flag("exact_red").alias("exact_flag"),
        health_flag("red").alias("incremental_flag"),
    )
    return house_flags.filter("exact_flag <> incremental_flag")


def _filter_mapped_houses(houses: DataFrame, devices: DataFrame) -> DataFrame:
    return houses.join(get_mapped_houses(devices), "hse_id", "left_semi")


def _count_house_faults(modems: DataFrame) -> DataFrame:
    return compute_house_counts(modems, F.expr("sum(inhome_wiring_flag) AS bad_wiring"))
