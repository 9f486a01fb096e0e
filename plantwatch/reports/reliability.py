"""Reliability reports on issues a single health flag misses: outages, flapping, faulty models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.text import null_if_empty
from plantwatch.operators.health import DEVICE_LEVEL_KEYS
from plantwatch.operators.keyed import join_skewed, get_latest_per_key, sum_columns
from plantwatch.operators.lookup import with_target_id
from plantwatch.operators.readings import filter_has_house_id
from plantwatch.operators.sequences import Lag, with_window_measures
from plantwatch.reports.health import find_root_causes
from plantwatch.storage.scratch import materialize_with_metrics


def detect_outages(
    readings: DataFrame,
    devices: DataFrame,
    silence_seconds: int = 600,
    min_houses: int = 3,
    min_share: float = 0.9,
) -> DataFrame:
    """Find the topmost devices where at least `min_share` of downstream modems stopped reporting.

    A cut cable produces no readings rather than red ones, so the health rollup misses it. A modem
    is silent if it was last seen more than `silence_seconds` before the feed's latest reading. It
    is attributed to the house in its last reading.
    """
    observations = readings.selectExpr(
        "equip_addr", "hse_id", "unix_seconds(received_at) AS heard"
    )
    last_seen = get_latest_per_key(
        filter_has_house_id(observations), ["equip_addr"], ["heard", "hse_id"]
    )
    last_seen, latest_timestamp = materialize_with_metrics(last_seen, "max(heard)")
    is_silent = F.col("heard") < latest_timestamp - silence_seconds
    silence_flags = last_seen.withColumn("mer_flag", is_silent.cast("int"))
    root_causes = find_root_causes(silence_flags, devices, min_houses, min_share)
    return root_causes.withColumnRenamed("red", "silent")


def detect_flapping(flag_writes: DataFrame, min_flips: int = 3) -> DataFrame:
    """Find ids whose written flag switched between red and green at least `min_flips` times."""
    valid_writes = with_target_id(flag_writes).filter(
        "id IS NOT NULL AND mer_flag IS NOT NULL"
    )
    distinct_writes = valid_writes.selectExpr(
        "id", "write_no", "mer_flag = 1 AS is_red"
    ).distinct()
    lagged = with_window_measures(
        distinct_writes, ["id"], ["write_no"], {"was_red": Lag("is_red")}
    )
    counts = lagged.groupBy("id").agg(
        F.expr("count(*) AS writes"),
        F.expr("count_if(is_red <> was_red) AS flips"),
        F.expr("max_by(is_red, write_no) AS ends_red"),
    )
    return counts.filter(F.col("flips") >= min_flips)


def compute_time_in_red(alerts: DataFrame) -> DataFrame:
    """Compute alert count, total cleared-alert duration and open-alert start per device and level.

    Raised and cleared events alternate, so a signed sum of timestamps gives the total duration
    without pairing the rows.
    """
    totals = alerts.groupBy(*DEVICE_LEVEL_KEYS).agg(
        F.expr("count_if(alert = 'raised') AS alerts"),
        F.expr(
            "sum(IF(alert = 'raised', -1, 1) * unix_seconds(batch_start)) AS balance"
        ),
        F.expr(
            "max_by(IF(alert = 'raised', batch_start, NULL), batch_start) AS red_since"
        ),
    )
    return totals.selectExpr(
        *DEVICE_LEVEL_KEYS,
        "alerts",
        "balance + coalesce(unix_seconds(red_since), 0) AS seconds_red",
        "red_since",
    )


def compute_health_by_model(readings: DataFrame) -> DataFrame:
    """Compare each model's red modem count with the count expected from its nodes' red shares.

    Stratifying by node avoids penalizing a model just because it is common on an unhealthy node.
    """
    modems = get_latest_per_key(readings, ["equip_addr"], ["poll_no"])
    node_model_counts = modems.groupBy(
        "node", null_if_empty("model_name").alias("model_name")
    ).agg(F.expr("count(*) AS modems"), F.expr("sum(mer_flag) AS red"))
    node_shares = node_model_counts.groupBy("node").agg(
        F.expr("sum(red) / sum(modems) AS node_share")
    )
    return (
        join_skewed(node_model_counts, node_shares, ["node"])
        .groupBy("model_name")
        .agg(
            *sum_columns("modems", "red"),
            F.expr("sum(modems * node_share) AS expected_red"),
        )
    )
