"""Tests comparing the closed-form counters with a reference that iterates over batches and readings."""

from collections import defaultdict
from dataclasses import dataclass, field
from random import Random

import pytest
from pyspark.sql import functions as F

from plantwatch.operators import counters
from tests.compare import to_sorted_rows
from tests.samples import make_df

READINGS_SCHEMA = (
    "slot bigint, msg_offset bigint, hse_id string, equip_addr string, mer_flag int"
)
NUM_SLOTS = 8


@dataclass
class ModemCounter:
    modems: int = 0
    red: int = 0
    flags: dict = field(default_factory=dict)

    def hear(self, child_id: str, flag: int, modem_count: int, red_count: int) -> None:
        """Add a new child's counts, or apply only the flag delta for an existing child."""
        is_new = child_id not in self.flags
        self.modems += modem_count * is_new
        self.red += red_count if is_new else flag - self.flags[child_id]
        self.flags[child_id] = flag

    def report(self) -> tuple[int, int, int]:
        return int(2 * self.red >= self.modems), self.modems, self.red


def compute_expected_counts(readings: list[tuple]) -> list[list[tuple]]:
    """Return the final counts for all three levels. A house's feeder ID is the first letter of its ID."""
    levels = houses, feeders, second_level = [
        defaultdict(ModemCounter) for _ in range(3)
    ]
    for slot in range(NUM_SLOTS):
        for _, _, house, modem, flag in sorted(
            row for row in readings if row[0] == slot
        ):
            is_new_red_house = flag and house not in houses
            houses[house].hear(modem, flag, 1, is_new_red_house)
        for house, counter in houses.items():
            feeders[house[0]].hear(house, *counter.report())
        for feeder, counter in feeders.items():
            second_level[feeder].hear(feeder, *counter.report())
    return [
        sorted((key, c.modems, c.red) for key, c in level.items()) for level in levels
    ]


def generate_random_readings(seed: int) -> list[tuple]:
    choice = Random(seed).choice
    house_ids = [
        f"{feeder}{n}" for feeder in "abcdefghijklmnopqrstuvwxyz" for n in range(4)
    ]
    return [
        (
            choice(range(NUM_SLOTS)),
            offset,
            choice(house_ids),
            choice("xyz"),
            choice([0, 1]),
        )
        for offset in range(600)
    ]


def make_modem_marks(spark, readings: list[tuple]):
    return counters.compute_modem_snapshots(
        make_df(spark, READINGS_SCHEMA, readings), F.col("slot")
    )


def with_topology_ids(houses_df):
    return houses_df.selectExpr(
        "*", "left(hse_id, 1) AS feeder_id", "hse_id AS household_id"
    )


def collect_level_counts(houses_df, feeders_df) -> list[list[tuple]]:
    levels = (houses_df, feeders_df, counters.compute_second_level_counters(feeders_df))
    return [to_sorted_rows(df.select(df.columns[0], "modems", "red")) for df in levels]


@pytest.mark.parametrize("seed", [1, 2])
def test_closed_form_matches_reference_on_random_streams(spark, seed):
    readings = generate_random_readings(seed)
    houses_df = with_topology_ids(
        counters.compute_house_counters(make_modem_marks(spark, readings))
    )
    assert collect_level_counts(
        houses_df, counters.compute_feeder_counters(houses_df)
    ) == compute_expected_counts(readings)


@pytest.mark.parametrize("cut", [100, 450])
def test_incremental_update_matches_reference_with_late_and_duplicate_readings(
    spark, cut
):
    readings = generate_random_readings(cut)
    stored_df = make_modem_marks(spark, readings[:cut])
    incoming_df = make_modem_marks(spark, readings[cut - 20 :])
    old_houses_df = counters.compute_house_counters(stored_df).checkpoint()
    matched_df = stored_df.join(incoming_df, ["hse_id", "equip_addr"], "left_semi")
    houses_df = with_topology_ids(
        counters.update_house_counters(old_houses_df, matched_df, incoming_df)
    ).checkpoint()
    old_feeders_df = counters.compute_feeder_counters(with_topology_ids(old_houses_df))
    feeders_df = counters.update_feeder_counters(
        old_feeders_df, with_topology_ids(old_houses_df), houses_df
    ).checkpoint()
    assert collect_level_counts(houses_df, feeders_df) == compute_expected_counts(
        readings
    )
    assert to_sorted_rows(feeders_df) == to_sorted_rows(
        counters.compute_feeder_counters(houses_df)
    )
