"""Legacy incremental counters from the first deployment, kept for backward compatibility.

A house's first reading sets `modems` to 1 and `red` to that reading's flag. Each new modem adds 1
to `modems` and nothing to `red`, even if it is red. An existing modem adjusts `red` by its flag
delta. As a result, `red` undercounts and can be negative. At the parent level, a house contributes
its counters as of its first batch, and only its flag deltas after that.

The +1 and -1 deltas cancel out, so a modem's history reduces to its last flag minus its first.
The counters therefore need no sequential scan of the readings, only min, max and sum aggregates,
which are order-independent and combine map-side. For the same reason, stored counters can be
updated by subtracting a child's old contribution and adding its new one, without reading siblings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.rules import is_mostly_red
from plantwatch.operators.health import HOUSE_MODEM_KEYS, with_health_flag
from plantwatch.operators.keyed import sum_columns
from plantwatch.operators.readings import filter_has_house_id
from plantwatch.operators.sequences import First, Lag, RunningSum, with_window_measures

_SNAPSHOT_TYPE = "struct<slot: bigint, msg_offset: bigint, mer_flag: int>"
MODEM_SNAPSHOTS_DDL = f"hse_id string, equip_addr string, oldest {_SNAPSHOT_TYPE}, opening {_SNAPSHOT_TYPE}, newest {_SNAPSHOT_TYPE}"
HOUSE_COUNTERS_DDL = f"""
    hse_id string, modems bigint, red bigint, exact_red bigint, opening_modems bigint,
    opening_red bigint, oldest {_SNAPSHOT_TYPE}, newest {_SNAPSHOT_TYPE}, last_equip_addr string
"""
FEEDER_COUNTERS_DDL = f"""
    device_id string, modems bigint, red bigint, opening_modems bigint, opening_red bigint,
    first_slot bigint, last_report struct<newest: {_SNAPSHOT_TYPE}, hse_id: string, household_id: string>
"""


def compute_modem_snapshots(
    readings: DataFrame, slot: Column | None = None
) -> DataFrame:
    """Return the three readings per house modem that the counters depend on.

    These are the `oldest`, the `newest`, and the last reading of the first batch (`opening`).
    Readings are ordered by `slot`, then by offset; without a slot they form a single batch.
    """
    slot = F.lit(0).cast("bigint") if slot is None else slot
    snapshot = F.struct(slot.alias("slot"), "msg_offset", "mer_flag")
    # Negate the slot so that max() selects the last reading of the earliest slot.
    opening = F.struct((-slot).alias("slot"), "msg_offset", "mer_flag")
    snapshots = filter_has_house_id(readings).select(
        *HOUSE_MODEM_KEYS,
        snapshot.alias("oldest"),
        opening.alias("opening"),
        snapshot.alias("newest"),
    )
    return merge_marks(snapshots)


def merge_marks(marks: DataFrame) -> DataFrame:
    """Merge snapshots from different parts of the stream into one row per house modem."""
    return marks.groupBy(*HOUSE_MODEM_KEYS).agg(
        F.expr("min(oldest) AS oldest"),
        F.expr("max(opening) AS opening"),
        F.expr("max(newest) AS newest"),
    )


def compute_house_counters(marks: DataFrame) -> DataFrame:
    """Compute each house's current and first-batch counters, plus the true count in `exact_red`."""
    return _aggregate_by_house(_compute_modem_contributions(marks, 1))


def update_house_counters(
    houses: DataFrame, previous_marks: DataFrame, marks: DataFrame
) -> DataFrame:
    """Update `houses` with the snapshots in `marks`, given the same modems' `previous_marks`."""
    current_totals = houses.selectExpr(
        "hse_id",
        "modems",
        "exact_red",
        "red - oldest.mer_flag AS moved",
        "opening_modems",
        "opening_red - oldest.mer_flag AS moved_at_opening",
        "oldest",
        "struct(newest, last_equip_addr AS equip_addr) AS last_seen",
    )
    deltas = _compute_modem_contributions(previous_marks, -1).union(
        _compute_modem_contributions(merge_marks(previous_marks.union(marks)), 1)
    )
    return _aggregate_by_house(current_totals.unionByName(deltas))


def _compute_modem_contributions(marks: DataFrame, sign: int) -> DataFrame:
    return marks.selectExpr(
        "hse_id",
        f"{sign} AS modems",
        f"{sign} * newest.mer_flag AS exact_red",
        f"{sign} * (newest.mer_flag - oldest.mer_flag) AS moved",
        f"{sign} AS opening_modems",
        f"{sign} * (opening.mer_flag - oldest.mer_flag) AS moved_at_opening",
        "oldest",
        "struct(newest, equip_addr) AS last_seen",
    )


def _aggregate_by_house(contributions: DataFrame) -> DataFrame:
    """Aggregate by house. The first slot never increases, so later opening counts are dropped."""
    cohorts = contributions.groupBy("hse_id", F.expr("oldest.slot AS slot")).agg(
        *sum_columns(
            "modems", "exact_red", "moved", "opening_modems", "moved_at_opening"
        ),
        F.expr("min(oldest) AS oldest"),
        F.expr("max(last_seen) AS last_seen"),
    )
    return cohorts.groupBy("hse_id").agg(
        *sum_columns("modems", "exact_red"),
        F.expr("min(oldest).mer_flag + sum(moved) AS red"),
        F.expr("min_by(opening_modems, slot) AS opening_modems"),
        F.expr("min(oldest).mer_flag + min_by(moved_at_opening, slot) AS opening_red"),
        F.expr("min(oldest) AS oldest"),
        F.expr("max(last_seen).newest AS newest"),
        F.expr("max(last_seen).equip_addr AS last_equip_addr"),
    )


def _reported_red_count() -> Column:
    """Return a child's contribution to its parent's `red`: opening count plus flag delta."""
    current_flag = is_mostly_red().cast("int")
    opening_flag = is_mostly_red("opening_red", "opening_modems").cast("int")
    return F.col("opening_red") + current_flag - opening_flag


def compute_feeder_counters(houses: DataFrame) -> DataFrame:
    """Compute level-1 counters from house counters that include `feeder_id` and `household_id`."""
    return _aggregate_by_feeder(_compute_house_contributions(houses, 1))


def update_feeder_counters(
    feeders: DataFrame, old_houses: DataFrame, new_houses: DataFrame
) -> DataFrame:
    """Update `feeders` by replacing the contributions of `old_houses` with those of `new_houses`."""
    deltas = _compute_house_contributions(old_houses, -1).union(
        _compute_house_contributions(new_houses, 1)
    )
    return _aggregate_by_feeder(feeders.unionByName(deltas))


def _compute_house_contributions(houses: DataFrame, sign: int) -> DataFrame:
    return houses.filter("feeder_id IS NOT NULL").select(
        F.expr("feeder_id AS device_id"),
        F.expr(f"{sign} * opening_modems AS modems"),
        (sign * _reported_red_count()).alias("red"),
        F.expr(f"{sign} * opening_modems AS opening_modems"),
        F.expr(f"{sign} * opening_red AS opening_red"),
        F.expr("oldest.slot AS first_slot"),
        F.expr("struct(newest, hse_id, household_id) AS last_report"),
    )


def _aggregate_by_feeder(contributions: DataFrame) -> DataFrame:
    last_report = F.expr("max(last_report) AS last_report")
    cohorts = contributions.groupBy("device_id", "first_slot").agg(
        *sum_columns("modems", "red", "opening_modems", "opening_red"), last_report
    )
    return cohorts.groupBy("device_id").agg(
        *sum_columns("modems", "red"),
        F.expr("min_by(opening_modems, first_slot) AS opening_modems"),
        F.expr("min_by(opening_red, first_slot) AS opening_red"),
        F.expr("min(first_slot) AS first_slot"),
        last_report,
    )


def compute_second_level_counters(feeders: DataFrame) -> DataFrame:
    """Compute level-2 counters, keyed by the level-1 device because it acts as its own parent."""
    counters = feeders.select(
        "device_id",
        F.expr("opening_modems AS modems"),
        _reported_red_count().alias("red"),
    )
    return with_health_flag(counters).withColumn("topology_level", F.lit(2))


def counter_changes(readings: DataFrame) -> DataFrame:
    """Return the running house counters after each reading."""
    order = ["msg_offset"]
    flags = readings.select(*order, *HOUSE_MODEM_KEYS, "mer_flag")
    lagged_flags = with_window_measures(
        flags, HOUSE_MODEM_KEYS, order, {"flag_before": Lag("mer_flag")}
    )
    house_measures = {
        "modems": RunningSum("int(flag_before IS NULL)"),
        "moved": RunningSum("coalesce(mer_flag - flag_before, 0)"),
        "first_flag": First("mer_flag"),
    }
    running_totals = with_window_measures(
        lagged_flags, ["hse_id"], order, house_measures
    )
    return with_health_flag(
        running_totals.selectExpr(
            *order, *HOUSE_MODEM_KEYS, "modems", "first_flag + moved AS red"
        )
    )


def first_and_last(readings: DataFrame) -> DataFrame:
    """Keep only each house modem's first and last reading, which yield the same counters."""
    first, last = (
        f"struct({agg}(msg_offset) AS msg_offset, {agg}_by(mer_flag, msg_offset) AS mer_flag)"
        for agg in ("min", "max")
    )
    endpoints = readings.groupBy(*HOUSE_MODEM_KEYS).agg(
        F.expr(f"array({first}, {last}) AS ends")
    )
    return endpoints.selectExpr(*HOUSE_MODEM_KEYS, "inline(array_distinct(ends))")
