"""Tests for quarantine handling and idempotency in the batch jobs."""

from datetime import date

import pytest

from plantwatch.jobs import households, lookup
from plantwatch.jobs.archive import ReadingsArchive
from plantwatch.jobs.bank import load_bank
from plantwatch.jobs.topology import (
    export_devices,
    map_households,
    read_household_paths,
)
from plantwatch.operators.devices import get_latest_devices
from plantwatch.plans import dashboard
from plantwatch.reports import bank
from plantwatch.schemas import FLAG_WRITE_SCHEMA, TEXT_LINE_SCHEMA
from tests.compare import to_sorted_rows, assert_results_equal
from tests.costs import collect_stage_metrics
from tests.samples import (
    RED,
    make_device,
    make_df,
    make_message,
    messages,
    add_row_numbers,
    polls,
    make_record,
    topology,
)

PLANT = [
    make_device("amp"),
    make_device("tap", "amp"),
    make_device("home", "tap", "H1"),
]


def test_exports_report_missing_ids_loops_and_broken_paths(spark, tmp_path):
    invalid_devices = [
        make_device("", "tap"),
        make_device("p", "q"),
        make_device("q", "p", "H2"),
        make_device("r", "?", "H3"),
    ]
    topology_df = topology(spark, *PLANT, *invalid_devices)
    export_devices(topology_df, str(tmp_path))
    map_households(topology_df, str(tmp_path))

    def read_output(name, *columns):
        return to_sorted_rows(spark.read.parquet(str(tmp_path / name)).select(*columns))

    assert read_output("quarantine", "line_no") == [(4,)]
    assert read_output("loops", "id", "loop_id") == [("p", "p"), ("q", "p")]
    assert read_output("broken", "stop_id", "problem") == [
        ("?", "unknown_id"),
        ("q", "loop"),
    ]


def test_ids_and_types_with_delimiters_round_trip_through_map_and_json(
    spark, warehouse, tmp_path
):
    taps = [
        make_device("tap_1", "a|b", device_type="tap|old"),
        make_device("tap_2", "a|b"),
        make_device("a|b"),
    ]
    colliding_devices = [
        make_device("x", device_type="y_z"),
        make_device("x_y", device_type="z"),
    ]
    homes = [
        make_device("one", "tap_1", "H1"),
        make_device("two", "tap_2", "H2"),
        make_device("odd", "x", "H3"),
    ]
    topology_df = topology(spark, *taps, *colliding_devices, *homes)
    map_households(topology_df, str(tmp_path))
    assert to_sorted_rows(read_household_paths(warehouse, str(tmp_path))) == [
        ("odd", "H3", []),
        ("one", "H1", ["tap_1", "a|b"]),
        ("two", "H2", ["tap_2", "a|b"]),
    ]
    assert to_sorted_rows(warehouse.quarantine("household_map").read()) == [
        ("odd", "H3", "x_y_z")
    ]
    lookup.load_device_json(warehouse, export_devices(topology_df, str(tmp_path)))
    assert warehouse.lookup.read().filter("id = 'one'").first().path == ["tap_1", "a|b"]


def test_json_load_is_idempotent_and_keeps_last_line_per_id(warehouse, tmp_path):
    # The truncated line and the line with an empty ID are synthetic.
    invalid_lines = ['{"ID": "b", "NODE_', '{"ID": ""}']
    lines = [
        '{"ID": "a", "LATITUDE": "1"}',
        *invalid_lines,
        "",
        '{"ID": "a", "NODE_PATH": "x|y"}',
    ]
    (tmp_path / "devices.json").write_text("\n".join(lines))
    for _ in range(2):
        lookup.load_device_json(warehouse, str(tmp_path / "devices.json"))
    loaded_df = warehouse.lookup.read().select("id", "latitude", "path")
    assert to_sorted_rows(loaded_df) == [("a", None, ["x", "y"])]
    assert to_sorted_rows(warehouse.quarantine("device_json").read()) == sorted(
        zip(invalid_lines)
    )


def test_device_json_is_read_once(spark, warehouse, tmp_path):
    # The invalid device lines are synthetic.
    invalid_lines = ['{"ID": null}', '{"ID": "p|q", "NODE_', "null"]
    valid_lines = [
        '{"ID": "tap", "NODE_PATH": "old"}',
        '{"ID": "a|b", "NODE_PATH": null}',
        *['{"ID": "tap", "UPSTREAM_DEVICE_ID": "a|b", "NODE_PATH": "a|b"}'] * 2,
    ]
    lines = [*valid_lines, "", *invalid_lines]
    json_path = tmp_path / "devices.json"
    json_path.write_text("\n".join(lines))
    metrics = collect_stage_metrics(
        spark, lambda: lookup.load_device_json(warehouse, str(json_path))
    )
    assert to_sorted_rows(warehouse.lookup.read().select("id", "path")) == [
        ("a|b", []),
        ("tap", ["a|b"]),
    ]
    assert to_sorted_rows(warehouse.quarantine("device_json").read()) == sorted(
        zip(invalid_lines)
    )
    assert metrics.rows_read == len(lines)


def test_flag_writes_are_order_independent_and_idempotent(spark, warehouse):
    lookup.load_devices(warehouse, get_latest_devices(topology(spark, *PLANT)))
    older_writes = [
        (1, "tap", 1.0, 1),
        (2, "amp_amplifier", 1.0, 2),
        (3, "_tap", 1.0, 1),
    ]
    newer_writes = [(4, "tap_tap", None, None), (5, "stranger", 0.0, 0)]
    for writes in (newer_writes, older_writes, older_writes):
        lookup.apply_flag_writes(warehouse, make_df(spark, FLAG_WRITE_SCHEMA, writes))
    assert to_sorted_rows(
        warehouse.lookup.read().select("id", "node_path", "mer_flag")
    ) == [
        ("amp", "", 1.0),
        ("home", "tap|amp", None),
        ("stranger", None, 0.0),
        ("tap", "amp", None),
    ]
    assert (
        to_sorted_rows(warehouse.quarantine("flag_writes").read()) == older_writes[2:]
    )


def test_reload_recomputes_descendant_paths_and_preserves_flags(spark, warehouse):
    lookup.load_devices(warehouse, get_latest_devices(topology(spark, *PLANT)))
    lookup.apply_flag_writes(
        warehouse, make_df(spark, FLAG_WRITE_SCHEMA, [(1, "home", 1.0, 0)])
    )
    updates_df = topology(
        spark, make_device("node"), make_device("tap", "node"), make_device(None)
    )
    assert to_sorted_rows(lookup.reload_topology(warehouse, updates_df)) == [
        ("home",),
        ("node",),
        ("tap",),
    ]
    assert to_sorted_rows(lookup.reload_topology(warehouse, updates_df)) == []
    home = warehouse.lookup.read().filter("id = 'home'").first()
    assert (home.node_path, home.mer_flag) == ("tap|node", 1.0)
    assert warehouse.quarantine("topology_lines").read().count() == 1


def test_backfill_does_not_overwrite_live_message(spark, warehouse):
    history_df = polls(spark, make_record("M1", snr=RED), make_record("M2", snr=RED))
    for _ in range(2):
        households.merge_messages(
            warehouse, messages(spark, make_message(1, 0, "M1", house=""))
        )
        households.backfill_households(warehouse, history_df)
    stored_df = warehouse.read_households().select("equip_addr", "hse_id", "mer_flag")
    assert to_sorted_rows(stored_df) == [("M1", None, 0), ("M2", "H1", 1)]


def test_quarantines_rows_exceeding_flag_table_column_length(spark, warehouse):
    max_length_id, too_long_id = "H" * 30, "H" * 31
    topology_df = topology(
        spark,
        *PLANT,
        make_device("a", None, max_length_id),
        make_device("b", "tap", too_long_id)
    )
    history_df = polls(
        spark,
        make_record(snr=RED),
        make_record(house=max_length_id),
        make_record(house=too_long_id),
    )
    for _ in range(2):
        households.save_topology_flags(
            warehouse, history_df, get_latest_devices(topology_df)
        )
    assert to_sorted_rows(warehouse.topology_flags.read()) == [
        ("H1", 1, "tap_tap", 0),
        (max_length_id, 0, None, 0),
    ]
    assert to_sorted_rows(warehouse.quarantine("topology_flags").read()) == [
        (too_long_id, 0, "tap_tap", 0)
    ]


def test_archive_adds_late_rows_to_day_partition_without_duplicates(spark, tmp_path):
    archive = ReadingsArchive(spark, str(tmp_path))
    first_day = "01-MAR-24 23:59:59"
    export = [
        make_record(poll_time=first_day),
        make_record(),
        make_record(poll_time=""),
        make_record(snr="?"),
    ]
    for records in (export, export, [make_record("late", poll_time=first_day)]):
        archive.add(polls(spark, *records))
    daily_counts_df = archive.manifest.read().select("poll_day", "readings")
    assert to_sorted_rows(daily_counts_df) == [
        (None, 1),
        (date(2024, 3, 1), 2),
        (date(2024, 3, 4), 1),
    ]
    assert archive.quarantine.read().count() == 1
    assert (tmp_path / "readings" / "poll_day=2024-03-01").is_dir()


def test_archive_keeps_distinct_rows_with_same_poll_number_across_exports(
    spark, tmp_path
):
    archive = ReadingsArchive(spark, str(tmp_path))
    for record in (make_record(poll_time=""), make_record(poll_time="", snr=RED)):
        archive.add(polls(spark, record))
    assert to_sorted_rows(archive.read().select("poll_no", "mer_flag")) == [
        (1, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("device_id", ["ring2", "a|b"])
def test_single_device_map_matches_bulk_result(spark, data_dirs, device_id):
    bulk_df = dashboard.stored_device_map(spark, data_dirs["awkward"])
    single_df = dashboard.stored_device_map(spark, data_dirs["awkward"], device_id)
    assert_results_equal(single_df, bulk_df.filter(bulk_df.selected_id == device_id))


@pytest.mark.parametrize("device_id", ["ring2", "'; --", "stranger", " root"])
def test_single_device_lookup_matches_bulk_result(spark, data_dirs, device_id):
    bulk_df = dashboard.device_explorer(spark, data_dirs["awkward"])
    single_df = dashboard.device_explorer(spark, data_dirs["awkward"], device_id)
    assert_results_equal(single_df, bulk_df.filter(bulk_df.selected_id == device_id))
    (row,) = dashboard.device_point_lookup(
        spark, data_dirs["awkward"], device_id
    ).collect()
    assert row.found == (device_id != " root")


def test_bank_queries_use_defaults_and_reject_invalid_values(spark, warehouse):
    lines = ['29;"a";"single";"b";;5', '"age";"job"', '30;"a";"married";"b";;5', "x;y"]
    load_bank(warehouse, make_df(spark, TEXT_LINE_SCHEMA, add_row_numbers(zip(lines))))
    assert to_sorted_rows(warehouse.quarantine("bank_lines").read()) == [(4, "x;y")]
    assert to_sorted_rows(bank.count_ages_below(spark)) == [(30, 29, 1)]
    assert to_sorted_rows(bank.count_ages_by_marital(spark)) == [("single", 29, 1)]
    with pytest.raises(ValueError, match="integer"):
        bank.count_ages_below(spark, "30 OR true")
    with pytest.raises(ValueError, match="one of"):
        bank.count_ages_by_marital(spark, "widowed")
