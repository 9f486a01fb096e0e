"""Approximate aggregations using mergeable sketches, which shuffle only a few kilobytes per group.

Distinct counts use theta sketches. They are exact for small groups, and the estimate for a large
group depends only on the set of values, regardless of input order or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.times import utc_day
from plantwatch.operators.health import with_house_values
from plantwatch.operators.paths import LINK_COLUMNS, with_paths
from plantwatch.operators.readings import filter_has_house_id, filter_has_poll_time
from plantwatch.schemas import SNR_COLUMN

# Sketches retain 2^12 hashes, giving a standard error of 1.6%.
SKETCH_BITS = 12
# Limits the percentile rank error to 0.1% of the row count.
RANK_ACCURACY = 1000
MEASURES = (SNR_COLUMN, "cm_icfr", "ripples", "pre_eq_tap_9", "pre_eq_tap_10")
PERCENTILES = (5, 25, 50, 75, 95)


def estimate_distinct_modems(readings: DataFrame) -> DataFrame:
    """Estimate distinct modems and those with any red reading by node and day, by node and overall."""
    sketch_columns = ("modems", "red_modems")
    dated_readings = filter_has_poll_time(
        readings.filter("node IS NOT NULL")
    ).withColumn("poll_day", utc_day("poll_time"))
    daily_sketches = dated_readings.groupBy("node", "poll_day").agg(
        *_build_sketches("equip_addr", *sketch_columns)
    )
    scope_expr = "CASE grouping_id() WHEN 0 THEN 'node_day' WHEN 1 THEN 'node' ELSE 'all' END AS scope"
    rolled_up = daily_sketches.rollup("node", "poll_day").agg(
        F.expr(scope_expr), *_union_sketches(sketch_columns)
    )
    return rolled_up.select(
        "scope", "node", "poll_day", *_estimate_cardinalities(sketch_columns)
    )


def estimate_affected_accounts(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate each device's downstream billing accounts and how many ever had a red reading.

    Sketches are merged per feeder before propagating to ancestors, so each path is exploded once
    rather than once per household.
    """
    sketch_columns = ("accounts", "affected_accounts")
    account_readings = filter_has_house_id(readings).filter("acct_nbr IS NOT NULL")
    # Deduplicate first: with this many groups Spark builds sketches with sort-based aggregation.
    accounts = account_readings.groupBy("hse_id", "acct_nbr").agg(
        F.expr("max(mer_flag) AS mer_flag")
    )
    house_sketches = accounts.groupBy("hse_id").agg(
        *_build_sketches("acct_nbr", *sketch_columns)
    )
    device_paths = with_paths(
        with_house_values(devices.select(*LINK_COLUMNS, "house_id"), house_sketches)
    )
    household_sketches = device_paths.filter("accounts IS NOT NULL")
    feeder_sketches = (
        household_sketches.filter("size(path) > 0")
        .groupBy("path")
        .agg(*_union_sketches(sketch_columns))
    )
    exploded = feeder_sketches.selectExpr("explode(path) AS device_id", *sketch_columns)
    merged = (
        exploded.union(household_sketches.select("id", *sketch_columns))
        .groupBy("device_id")
        .agg(*_union_sketches(sketch_columns))
    )
    return merged.select("device_id", *_estimate_cardinalities(sketch_columns))


def estimate_signal_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate per-node percentiles of the five measurements used by the fault rules."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentile_aggs = [
        F.expr(
            f"percentile_approx(double({name}), array({quantiles_sql}), {RANK_ACCURACY}) AS {name}"
        )
        for name in MEASURES
    ]
    node_stats = readings.groupBy("node").agg(
        F.expr("count(*) AS readings"), *percentile_aggs
    )
    unpivoted = node_stats.unpivot(
        ["node", "readings"], list(MEASURES), "measure", "estimates"
    )
    exploded = unpivoted.select(
        "*", F.posexplode("estimates").alias("position", "estimate")
    )
    percentile = F.get(F.lit(list(percentiles)), F.col("position"))
    return exploded.select(
        "node", "measure", percentile.alias("percentile"), "readings", "estimate"
    )


def _build_sketches(column: str, total_alias: str, red_alias: str) -> list[Column]:
    return [
        F.expr(f"theta_sketch_agg({column}, {SKETCH_BITS}) AS {total_alias}"),
        F.expr(
            f"theta_sketch_agg(IF(mer_flag = 1, {column}, NULL), {SKETCH_BITS}) AS {red_alias}"
        ),
    ]


def _union_sketches(sketch_columns: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"theta_union_agg({name}, {SKETCH_BITS}) AS {name}")
        for name in sketch_columns
    ]


def _estimate_cardinalities(sketch_columns: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"theta_sketch_estimate({name}) AS {name}") for name in sketch_columns
    ]
