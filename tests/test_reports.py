"""Tests for reports against hand-computed results."""

from datetime import timedelta
from itertools import product

from plantwatch.operators.devices import get_latest_devices
from plantwatch.operators.readings import message_readings, poll_readings
from plantwatch.reports import reliability
from plantwatch.reports.coverage import suggest_house_ids
from plantwatch.reports.topology import find_field_changes
from plantwatch.schemas import FLAG_WRITE_SCHEMA
from tests.compare import to_sorted_rows
from tests.samples import (
    GREEN,
    RED,
    START,
    make_device,
    make_df,
    make_message,
    messages,
    add_row_numbers,
    polls,
    make_record,
    topology,
)


def test_mid_stream_outage_is_attributed_to_upstream_amplifier(spark):
    amplifiers = [
        make_device(name, "node", device_type="amplifier") for name in ("cut", "whole")
    ]
    taps = [
        make_device("tap0", "cut"),
        make_device("tap1", "cut"),
        make_device("tap2", "whole"),
    ]
    homes = [make_device(f"home{n}", f"tap{n // 3}", f"H{n}") for n in range(9)]
    devices_df = get_latest_devices(
        topology(spark, make_device("node"), *amplifiers, *taps, *homes)
    )
    # Houses 0 to 5 lose service after five minutes, and the modem in house 8 is switched off.
    events = [*product((0, 300), range(9)), *product((600, 900, 1200), (6, 7))]
    messages_df = messages(
        spark, *[make_message(time + n, time, f"M{n}", f"H{n}") for time, n in events]
    )
    outages_df = reliability.detect_outages(message_readings(messages_df), devices_df)
    assert to_sorted_rows(outages_df) == [("cut", "amplifier", 6, 6, 6, 2)]


def test_flapping_detection_ignores_null_flags_and_replayed_writes(spark):
    flags = [
        ("a", 1),
        ("a_tap", 0),
        ("a", None),
        ("a", 0),
        ("b", 1),
        ("a", 1),
        ("b", 0),
    ]
    writes_df = make_df(
        spark, FLAG_WRITE_SCHEMA, add_row_numbers((*write, 1) for write in flags) * 2
    )
    assert to_sorted_rows(reliability.detect_flapping(writes_df, min_flips=2)) == [
        ("a", 4, 2, True)
    ]


def test_time_in_red_sums_cleared_alerts_and_reports_open_alert_start(spark):
    transitions = zip([0, 30, 100, 110, 200], ["raised", "cleared"] * 3)
    rows = [
        ("tap", 1, START + timedelta(seconds=second), alert)
        for second, alert in transitions
    ]
    schema = "device_id string, topology_level int, batch_start timestamp, alert string"
    red_since = (START + timedelta(seconds=200)).replace(tzinfo=None)
    result_df = reliability.compute_time_in_red(make_df(spark, schema, rows))
    assert to_sorted_rows(result_df) == [("tap", 1, 3, 40, red_since)]


def test_model_health_controls_for_node_health(spark):
    modems = [("bad", "X", RED)] * 2 + [("fair", "X", GREEN)] * 3 + [("fair", "Y", RED)]
    records = [
        make_record(f"M{n}", snr=snr, node=node, model_name=model)
        for n, (node, model, snr) in enumerate(modems)
    ]
    result_df = reliability.compute_health_by_model(
        poll_readings(polls(spark, *records), "model_name")
    )
    assert to_sorted_rows(result_df) == [("X", 5, 2, 2.75), ("Y", 1, 1, 0.25)]


def test_field_changes_exclude_unchanged_fields(spark):
    topology_df = topology(
        spark, make_device("amp"), make_device("tap", "amp", gnis_id="G")
    )
    updates_df = topology(
        spark, make_device("amp", ""), make_device("tap", "new"), make_device("new")
    )
    assert to_sorted_rows(
        find_field_changes(
            get_latest_devices(topology_df), get_latest_devices(updates_df)
        )
    ) == [
        ("new", True, "device_type", None, "tap"),
        ("new", True, "id", None, "new"),
        ("tap", False, "gnis_id", "G", None),
        ("tap", False, "upstream_device_id", "amp", "new"),
    ]


def test_padded_house_id_is_repaired_only_on_unique_match(spark):
    topology_df = topology(
        spark,
        make_device("a", None, "7"),
        make_device("b", None, "8"),
        make_device("c", None, "08"),
    )
    house_ids = ["007", "007", " 7", "7", "008", "9"]
    readings_df = poll_readings(
        polls(spark, *[make_record(house=house_id) for house_id in house_ids])
    )
    suggestions_df = suggest_house_ids(readings_df, get_latest_devices(topology_df))
    assert to_sorted_rows(suggestions_df) == [(" 7", "7", 1, 1), ("007", "7", 2, 1)]
