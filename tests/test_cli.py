"""End-to-end CLI tests covering operator workflows from CSV exports to query results."""

import csv
import json
import shlex

import pytest
from pyspark.errors import StreamingQueryException

from plantwatch.cli import main
from plantwatch.schemas import DEVICE_FIELDS, FLAG_WRITE_SCHEMA, RECORD_FIELDS
from plantwatch.session import DEFAULT_CONF
from tests.compare import to_sorted_rows
from tests.samples import RED, as_line, make_device, make_df, make_record

PLANT = [
    make_device("amp", device_type="amplifier"),
    make_device("tap", "amp"),
    *[make_device(f"home{n}", "tap", f"H{n}", latitude="40.5") for n in (1, 2, 3)],
]
POLLS = [make_record("M1", "H1", RED), make_record("M2", "H2"), make_record("M3", "H3")]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Yield a CLI runner that expands `@` to `tmp_path` and returns the printed table rows."""
    header = [name.upper() for name in DEVICE_FIELDS]
    exports = {
        "plant.csv": [header, *PLANT],
        "update.csv": [header, make_device("home1", "amp", "H1")],
        "polls.csv": [RECORD_FIELDS, *POLLS],
    }
    for name, rows in exports.items():
        with open(tmp_path / name, "w", newline="") as csv_file:
            csv.writer(csv_file).writerows(rows)

    def run_command(command: str) -> list[list[str]]:
        main(shlex.split(command.replace("@", f"{tmp_path}/")))
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return sorted(
            [cell.strip() for cell in line[1:-1].split("|")] for line in table_lines[1:]
        )

    unset_keys = [key for key in DEFAULT_CONF if spark.conf.get(key, None) is None]
    yield run_command
    for key in unset_keys:
        spark.conf.unset(key)


def read_output_lines(output_dir) -> list[str]:
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def test_end_to_end_from_csv_exports_to_dashboard(run, tmp_path):
    run("export-devices --topology @plant.csv --output @export")
    home = json.loads(read_output_lines(tmp_path / "export" / "devices")[1])
    assert {
        "ID": "home1",
        "GNIS_ID": "",
        "NODE_PATH": "tap|amp",
    }.items() <= home.items()
    assert home["CHILDREN"] == {}

    run("load-lookup --devices @export/devices --warehouse @w")
    run("publish --polls @polls.csv --folder @topic")
    run("monitor --folder @topic --warehouse @w --once")
    red_query = "sql 'SELECT id, topology_level FROM lookup WHERE mer_flag = :flag' --bind flag=1"
    assert run(f"{red_query} --warehouse @w") == [["home1", "0"]]

    run("reload-topology --topology @update.csv --warehouse @w")
    (tmp_path / "repaired.txt").write_text(as_line(make_record("M2", "H2", RED)))
    run("publish-lines --lines @repaired.txt --folder @topic")
    run("monitor --folder @topic --warehouse @w --once")
    run("compact --warehouse @w")
    run("compact --warehouse @w --job health")
    run("obsolete --warehouse @w")
    assert [row[0] for row in run(f"{red_query} --warehouse @w")] == [
        "amp",
        "home1",
        "home2",
        "tap",
    ]
    assert ["tap", "1", "2", "1", "1.0"] in run("result health --warehouse @w")
    assert [row[3] for row in run("device-map tap --warehouse @w")] == [
        "[home2, tap]",
        "[home3, tap]",
        "[tap, amp]",
    ]
    route = run("device-map tap --drawing route --warehouse @w")
    assert [row[2] for row in route] == ["tap", "amp"]
    relatives = run("device tap --relatives --warehouse @w")
    assert [(row[1], row[3], row[-1]) for row in relatives] == [
        ("ancestor", "amp", "red"),
        ("descendant", "home2", "red"),
        ("descendant", "home3", "green"),
        ("self", "tap", "red"),
    ]


def test_monitor_with_household_map(run, tmp_path):
    run("map-households --topology @plant.csv --output @mapped --one-line")
    assert (
        read_output_lines(tmp_path / "mapped" / "map")[0]
        == "home1,H1,,40.5,,,tap_tap|amp_amplifier"
    )
    run("publish --polls @polls.csv --folder @topic")
    run("monitor --folder @topic --warehouse @w --household-map @mapped --once")
    assert ["amp", "2", "3", "1", "0.0"] in run("result health --warehouse @w")


def test_device_json_includes_all_source_columns(run, tmp_path):
    (tmp_path / "wide.csv").write_text(
        "Pole no.,upstream_device_id,NODE_PATH,ID\n 7,,stale,amp\n"
    )
    run("export-devices --topology @wide.csv --output @export")
    assert list(
        map(json.loads, read_output_lines(tmp_path / "export" / "devices"))
    ) == [
        {
            "Pole no.": " 7",
            "UPSTREAM_DEVICE_ID": "",
            "ID": "amp",
            "NODE_PATH": "",
            "CHILDREN": {},
        }
    ]


def test_export_devices_logs_topology_loops(run, tmp_path, caplog):
    (tmp_path / "flawed.csv").write_text("ID,UPSTREAM_DEVICE_ID\np,q\nq,p\n")
    run("export-devices --topology @flawed.csv --output @export")
    assert caplog.messages == [
        f"devices on loops: 2, listed in {tmp_path}/export/loops"
    ]


def test_streams_text_files_as_topic(run, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "007.txt").write_text(
        f"{as_line(POLLS[0])}\r\n\r\n{as_line(POLLS[1])}\n"
    )
    (tmp_path / "drop" / "010.txt").write_text(as_line(POLLS[2]))
    for job in ("readings", "quarantine"):
        run(f"stream {job} --folder @drop --text --batch-limit 1 --warehouse @w --once")
    readings = run("result readings --warehouse @w")
    assert {row[0]: row[1] for row in readings} == {"7": "M1", "9": "M2", "10": "M3"}
    assert [row[0] for row in run("result quarantine --warehouse @w")] == ["8"]

    (tmp_path / "drop" / "notes.txt").write_text("not a part of the topic")
    with pytest.raises(StreamingQueryException, match="no offset in the name"):
        run("stream quarantine --folder @drop --text --warehouse @w --once")


def test_replay_writes_red_devices(spark, run, tmp_path):
    run("replay --polls @polls.csv --topology @plant.csv --output @replay")
    red_devices_df = spark.read.parquet(str(tmp_path / "replay" / "red_devices"))
    assert to_sorted_rows(red_devices_df) == [
        ("home1", "address", 40.5, None, "H1", "tap|amp", 0)
    ]


def test_stream_jobs_accept_settings_and_topology(run):
    run("publish --polls @polls.csv --folder @topic")
    run("stream preview --folder @topic --warehouse @w --once --set row_limit=2")
    assert len(run("result preview --warehouse @w")) == 2
    run(
        "stream mapped_readings --folder @topic --warehouse @w --once --topology @plant.csv"
    )
    assert run("result mapped_readings --warehouse @w")[0][-3:] == [
        "home1",
        "tap",
        "amp",
    ]


def test_parses_raw_payload_files_into_readings(run, tmp_path):
    (tmp_path / "port").mkdir()
    (tmp_path / "port" / "payload").write_text("\r\n".join(map(as_line, POLLS)))
    run("packets --folder @port --raw --warehouse @w --once")
    assert [row[2] for row in run("result packets --warehouse @w")] == [
        "M1",
        "M2",
        "M3",
    ]


def test_bulk_loads_populate_target_tables(spark, run, tmp_path):
    make_df(spark, FLAG_WRITE_SCHEMA, [(1, "tap_tap", 1.0, 1)]).write.parquet(
        str(tmp_path / "writes")
    )
    run("apply-flags --writes @writes --warehouse @w")
    run("backfill --polls @polls.csv --warehouse @w")
    run("save-flags --polls @polls.csv --topology @plant.csv --warehouse @w")
    run("archive --polls @polls.csv --archive @archive")
    for table, count in {
        "lookup": "1",
        "household_info": "3",
        "topology_flags": "3",
    }.items():
        assert run(f"sql 'SELECT count(*) FROM {table}' --warehouse @w") == [[count]]
    assert spark.read.parquet(str(tmp_path / "archive" / "readings")).count() == 3


def test_bank_tutorial_commands(run, tmp_path):
    (tmp_path / "bank.csv").write_text(
        '"age";"job"\n29;a;"married";b;;5\n33;a;"single";b;;5\n'
    )
    run("load-bank --lines @bank.csv --warehouse @w")
    assert run("bank-ages --warehouse @w") == [["30", "29", "1"]]
    assert run("bank-ages --marital single --warehouse @w") == [["single", "33", "1"]]


def test_predefined_query_accepts_typed_settings(spark, run, data_dirs, tmp_path):
    run(
        f"query flagged_devices --data {data_dirs['awkward']} --set row_limit=3 --output @out"
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


@pytest.mark.parametrize(
    "command",
    [
        "",
        "monitor --folder @",
        "monitor --warehouse @w",
        "monitor --topics telemetry --warehouse @w",
        "monitor --folder @ --warehouse @w",
        "stream alerts --folder @ --warehouse @w",
        "query flagged_devices --data @ --set rows=3",
        "query flagged_devices --data @ --set row_limit=few",
        "bank-ages --max-age 3.5 --warehouse @w",
    ],
)
def test_rejects_missing_or_invalid_arguments(run, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2
