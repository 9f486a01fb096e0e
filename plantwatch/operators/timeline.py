"""Health over time: flag transitions per modem, and counts per device and period.

Only deltas are rolled up, never a full snapshot per period. The windows here hold one row per
period, so they grow with the time span and not with a key's traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.rules import is_mostly_red
from plantwatch.operators.health import DEVICE_LEVEL_KEYS, HOUSE_MODEM_KEYS
from plantwatch.operators.keyed import join_skewed, sum_columns
from plantwatch.operators.sequences import Lag, with_window_measures


def flag_transitions(readings: DataFrame) -> DataFrame:
    """Return the readings whose flag differs from the previous reading of the same house modem."""
    lag_measures = {
        "previous_offset": Lag("msg_offset"),
        "previous_flag": Lag("mer_flag"),
    }
    with_previous = with_window_measures(
        readings, HOUSE_MODEM_KEYS, ["msg_offset"], lag_measures
    )
    return with_previous.filter("mer_flag <> previous_flag").drop("previous_flag")


def count_changes(closing: DataFrame, period: str, order: str) -> DataFrame:
    """Compute per-period deltas to a house's modem count (`joined`) and red count (`moved`).

    `closing` has one row per house modem and period, with the `mer_flag` of its last reading in
    that period. The result has the same grain. The effective flag comes from the row with the
    greatest `order` so far.
    """
    modem_window = Window.partitionBy(*HOUSE_MODEM_KEYS).orderBy(period)
    latest_flag = F.max_by("mer_flag", order)
    current_flag = latest_flag.over(
        modem_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    previous_flag = latest_flag.over(
        modem_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flags = closing.select(
        "hse_id", period, current_flag.alias("flag"), previous_flag.alias("flag_before")
    )
    return flags.selectExpr(
        "hse_id",
        period,
        "int(flag_before IS NULL) AS joined",
        "flag - coalesce(flag_before, 0) AS moved",
    )


def compute_net_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Sum `joined` and `moved` per key, dropping keys where both net to zero."""
    return (
        changes.groupBy(*keys)
        .agg(*sum_columns("joined", "moved"))
        .filter("joined <> 0 OR moved <> 0")
    )


def build_level_timeline(
    changes: DataFrame, links: DataFrame, period: str
) -> DataFrame:
    """Roll up the houses' `count_changes` output into `running_counts` per device and period."""
    house_changes = changes.groupBy("hse_id", period).agg(
        *sum_columns("joined", "moved")
    )
    return running_counts(join_skewed(house_changes, links, ["hse_id"]), period)


def running_counts(changes: DataFrame, period: str) -> DataFrame:
    """Compute each device's cumulative counts at the end of every period in which it has changes.

    Modems with no new readings carry forward. Besides `modems` and `red`, the result has the
    boolean columns `is_new`, `is_red` and `was_red`.
    """
    by_device = changes.groupBy(*DEVICE_LEVEL_KEYS, period)
    running_window = Window.partitionBy(*DEVICE_LEVEL_KEYS).orderBy(period)
    counts = by_device.agg(*sum_columns("joined", "moved")).withColumns(
        {
            "modems": F.sum("joined").over(running_window),
            "red": F.sum("moved").over(running_window),
        }
    )
    is_new = F.expr("modems = joined")
    was_red = ~is_new & is_mostly_red("(red - moved)", "(modems - joined)")
    return counts.select(
        *DEVICE_LEVEL_KEYS,
        period,
        "modems",
        "red",
        is_new.alias("is_new"),
        is_mostly_red().alias("is_red"),
        was_red.alias("was_red"),
    )
