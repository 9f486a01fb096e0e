"""Historical reports for individual modems and nodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.times import utc_day
from plantwatch.operators.keyed import join_skewed, sum_columns, get_top_n_per_key
from plantwatch.operators.readings import (
    filter_has_house_id,
    build_snr_history,
    filter_has_poll_time,
)
from plantwatch.operators.sequences import Lead, Lag, RunningSum, with_window_measures
from plantwatch.schemas import SNR_COLUMN
from plantwatch.storage.scratch import materialize


def find_stale_rows(readings: DataFrame) -> DataFrame:
    """Find modems whose last message is out of order: its poll time precedes an earlier message's."""
    latest_per_poll = readings.groupBy("equip_addr", "poll_time").agg(
        F.expr("max(msg_offset) AS msg_offset"),
        F.expr("max_by(mer_flag, msg_offset) AS mer_flag"),
    )
    staleness = latest_per_poll.groupBy("equip_addr").agg(
        F.expr("max(msg_offset) AS stored_offset"),
        F.expr("max_by(msg_offset, poll_time) AS newest_offset"),
        F.expr(
            "unix_seconds(max(poll_time)) - unix_seconds(max_by(poll_time, msg_offset))"
            " AS seconds_behind"
        ),
        F.expr(
            "max_by(mer_flag, msg_offset) <> max_by(mer_flag, poll_time) AS flag_differs"
        ),
    )
    return staleness.filter("seconds_behind > 0")


def build_house_assignment_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of house assignments for each modem that has changed house."""
    modem_keys = ["equip_addr"]
    order_by = ["poll_time", "poll_no"]
    observations = materialize(
        filter_has_poll_time(filter_has_house_id(readings)).select(
            *modem_keys, "hse_id", *order_by
        )
    )
    per_house = observations.groupBy(*modem_keys, "hse_id").count()
    per_modem = per_house.groupBy(*modem_keys).agg(
        F.expr("count(*) AS houses"), F.expr("sum(count) AS total")
    )
    moved_modem_readings = join_skewed(
        observations, per_modem.filter("houses > 1"), modem_keys
    )
    ranked = with_window_measures(
        moved_modem_readings,
        modem_keys,
        order_by,
        {"rank": RunningSum("1"), "came_from": Lag("hse_id")},
    )
    assignment_measures = {
        "stay_no": RunningSum("1"),
        "valid_to": Lead("poll_time"),
        "next_rank": Lead("rank"),
    }
    assignments = with_window_measures(
        ranked.filter("NOT hse_id <=> came_from"),
        modem_keys,
        order_by,
        assignment_measures,
    )
    return assignments.selectExpr(
        "equip_addr",
        "int(stay_no) AS stay_no",
        "hse_id",
        "poll_time AS valid_from",
        "valid_to",
        "coalesce(next_rank, total + 1) - rank AS readings",
    )


def find_red_episodes(readings: DataFrame) -> DataFrame:
    """Find each modem's runs of consecutive red readings, with the recovery time, if any.

    Uses gaps-and-islands grouping: the readings in a run and the green reading that ends it all
    have the same number of preceding green readings.
    """
    history = build_snr_history(readings).drop("poll_no")
    measures = {"greens": RunningSum("1 - mer_flag"), "flag_before": Lag("mer_flag")}
    windowed = with_window_measures(history, ["equip_addr"], ["poll_time"], measures)
    episode_readings = windowed.filter("mer_flag = 1 OR flag_before = 1")
    episodes = episode_readings.groupBy(
        "equip_addr", F.expr("greens + mer_flag AS run")
    ).agg(
        F.expr("min(poll_time) AS started_at"),
        F.expr("max(IF(mer_flag = 0, poll_time, NULL)) AS recovered_at"),
        F.expr("sum(mer_flag) AS readings"),
        F.expr(f"min({SNR_COLUMN}) AS min_snr"),
    )
    return episodes.selectExpr(
        "equip_addr",
        "started_at",
        "recovered_at",
        "unix_seconds(recovered_at) - unix_seconds(started_at) AS seconds_red",
        "readings",
        "min_snr",
    )


def compute_daily_node_health(readings: DataFrame) -> DataFrame:
    """Aggregate readings and faults per node and day, including the previous day's red share."""
    dated_readings = filter_has_poll_time(readings).withColumn(
        "poll_day", utc_day("poll_time")
    )
    daily_modem_stats = dated_readings.groupBy("node", "poll_day", "equip_addr").agg(
        F.expr("count(*) AS readings"),
        F.expr("sum(mer_flag) AS red_readings"),
        F.expr("sum(inhome_wiring_flag) AS bad_wiring_readings"),
        F.expr(f"sum({SNR_COLUMN}) AS snr_sum"),
    )
    daily_node_stats = daily_modem_stats.groupBy("node", "poll_day").agg(
        *sum_columns("readings"),
        F.expr("count(*) AS modems"),
        *sum_columns("red_readings", "bad_wiring_readings"),
        F.expr("sum(snr_sum) / sum(readings) AS mean_snr"),
        F.expr("sum(red_readings) / sum(readings) AS red_share"),
    )
    previous_day_window = (
        Window.partitionBy("node").orderBy(F.unix_date("poll_day")).rangeBetween(-1, -1)
    )
    return daily_node_stats.withColumn(
        "previous_red_share", F.max("red_share").over(previous_day_window)
    )


def rank_worst_modems(
    readings: DataFrame, min_readings: int = 5, top_n: int = 10
) -> DataFrame:
    """Return each node's `top_n` modems by share of red readings, as replacement candidates."""
    counts = (
        readings.filter("node IS NOT NULL")
        .groupBy("node", "equip_addr")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("sum(mer_flag) AS red_readings"),
            F.expr(f"min({SNR_COLUMN}) AS min_snr"),
        )
    )
    candidates = counts.filter(
        (F.col("readings") >= min_readings) & (F.col("red_readings") > 0)
    )
    # The result has 25 decimal places, enough to distinguish any two shares for up to 10^12 readings.
    red_share = F.expr(
        "CAST(red_readings AS decimal(13, 0)) / CAST(readings AS decimal(24, 0))"
    )
    order_by = [red_share.desc(), F.desc("readings"), "equip_addr"]
    ranked = get_top_n_per_key(candidates, ["node"], order_by, top_n)
    return ranked.select(
        "node", "place", "equip_addr", "readings", "red_readings", "min_snr"
    )
