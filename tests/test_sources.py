"""Tests for file, topic and database sources. The hosts and password are dummy values."""

import csv
from datetime import timedelta
from unittest.mock import MagicMock

import pytest

from plantwatch.operators.partitions import assign_message_offsets
from plantwatch.operators.readings import encode_lines
from plantwatch.schemas import HOUSEHOLD_MAP_FIELDS, RECORD_FIELDS, build_string_schema
from plantwatch.sources import files
from plantwatch.sources.database import JdbcSource
from plantwatch.sources.topics import FolderTopic, parse_kafka_messages, open_topic
from plantwatch.streaming.ingest import HouseholdJob, PartitionedHouseholdJob
from tests.compare import to_sorted_rows, assert_results_equal
from tests.samples import RED, START, as_line, make_df, add_row_numbers, make_record

KAFKA_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, value binary"
)
EDGE_CASE_TEXTS = [
    'say "hi", go',
    "two\nlines",
    " padded ",
    "back\\slash",
    "Ü|x",
    "#1",
    "",
]


def test_poll_export_preserves_quotes_line_breaks_and_whitespace(spark, tmp_path):
    records = [make_record(text, service_tier=text) for text in EDGE_CASE_TEXTS]
    with open(tmp_path / "polls.csv", "w", newline="", encoding="utf-8") as export_file:
        csv.writer(export_file).writerows([RECORD_FIELDS, *records])
    lines_df = encode_lines(files.read_poll_export(spark, str(tmp_path)))
    assert to_sorted_rows(lines_df) == add_row_numbers(
        (as_line(fields),) for fields in records
    )


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    for name, numbers in {"a.txt": range(1, 101), "b.txt": range(101, 501)}.items():
        (tmp_path / name).write_text("\n".join(map(str, numbers)))
    lines_df = files.read_text_lines(session, str(tmp_path))
    assert to_sorted_rows(lines_df) == [
        (number, str(number)) for number in range(1, 501)
    ]


def test_topology_export_resolves_columns_by_name_and_checks_required_columns(
    spark, tmp_path
):
    (tmp_path / "good.csv").write_text("Upstream_Device_ID,NOTE,ID\namp,x,tap\n")
    (tmp_path / "bad.csv").write_text("ID,DEVICE_TYPE\ntap,tap\n")
    topology_df = files.read_topology_export(spark, str(tmp_path / "good.csv"))
    assert to_sorted_rows(topology_df) == [(1, "tap", *[None] * 6, "amp")]
    with pytest.raises(ValueError, match="UPSTREAM_DEVICE_ID"):
        files.read_topology_export(spark, str(tmp_path / "bad.csv"))


def test_household_map_round_trips(spark, tmp_path):
    rows = [(text, "H1", *[text] * 5) for text in EDGE_CASE_TEXTS]
    household_map_df = make_df(spark, build_string_schema(HOUSEHOLD_MAP_FIELDS), rows)
    files.write_household_map(household_map_df, str(tmp_path / "map"))
    assert_results_equal(
        files.read_household_map(spark, str(tmp_path / "map")), household_map_df
    )


def test_offsets_continue_across_published_exports(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for lines in ("ab", "cd"):
        topic.publish(
            make_df(
                spark, "poll_no bigint, msg_value string", add_row_numbers(zip(lines))
            )
        )
    assert to_sorted_rows(topic.read(spark).drop("received_at")) == add_row_numbers(
        zip("abcd")
    )


def make_kafka_records(spark, *records: tuple):
    """Build a DataFrame in Spark's Kafka source format from (partition, offset, delay_ms, line) tuples."""
    rows = [
        (
            "east",
            partition,
            offset,
            START + timedelta(milliseconds=delay_ms),
            line.encode(),
        )
        for partition, offset, delay_ms, line in records
    ]
    return make_df(spark, KAFKA_SCHEMA, rows)


def test_partitions_are_interleaved_by_timestamp_and_preserve_offset_order(spark):
    metadata = [
        (0, 5, 0),
        (0, 8191, 0),
        (0, 8192, 0),
        (0, 8197, 0),
        (2000, 3, 1),
        (1, 10, 4),
    ]
    metadata += [(1, 11, -2), (0, 2**40, 5)]
    records_df = make_kafka_records(
        spark, *[(*entry, str(n)) for n, entry in enumerate(metadata)][::-1]
    )
    result_df = assign_message_offsets(parse_kafka_messages(records_df), 100).drop(
        "received_at"
    )
    assert to_sorted_rows(result_df) == [
        (100 + n, str(n)) for n in range(len(metadata))
    ]


def test_offset_takes_precedence_over_timestamp_within_partition(
    spark, warehouse, tmp_path
):
    source_dir = str(tmp_path / "records")
    green_line = as_line(make_record())
    red_line = as_line(make_record(snr=RED))
    for batch in (
        [(2000, 8191, 9, red_line), (2000, 8192, 9, green_line)],
        [(2000, 8193, 0, red_line)],
    ):
        make_kafka_records(spark, *batch).write.mode("append").parquet(source_dir)
        for job in (HouseholdJob(warehouse), PartitionedHouseholdJob(warehouse)):
            job.catch_up(
                parse_kafka_messages(
                    spark.readStream.schema(KAFKA_SCHEMA).parquet(source_dir)
                )
            )
            assert to_sorted_rows(job.result().select("mer_flag")) == [
                (batch[-1][-1] == red_line,)
            ]


def test_open_topic_requires_either_kafka_or_folder():
    assert open_topic(folder="inbox") == FolderTopic("inbox")
    assert open_topic(
        brokers="broker:9092", topics="a, b", batch_limit=5
    ).source_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "maxOffsetsPerTrigger": "5",
    }
    for kwargs in ({}, {"brokers": "broker:9092"}, {"topics": "a", "folder": "inbox"}):
        with pytest.raises(ValueError, match="either"):
            open_topic(**kwargs)


def test_jdbc_source_pushes_down_query_and_omits_options_from_repr():
    database = JdbcSource("jdbc:example://host", {"password": "made-up"})
    session = MagicMock()
    database.query(session, "SELECT 1")
    reader_options = session.read.format("jdbc").options
    reader_options.assert_called_once_with(password="made-up")
    reader_options().options.assert_called_once_with(
        url=database.url, dbtable="(SELECT 1) answer"
    )
    assert "made-up" not in repr(database)


def test_jdbc_save_overwrites_table_with_selected_columns():
    mock_df = MagicMock()
    JdbcSource("jdbc:example://host").save(mock_df, "flags", ["id", "mer_flag"])
    mock_df.select.assert_called_once_with("id", "mer_flag")
    writer_options = mock_df.select().write.format("jdbc").options().options
    writer_options.assert_called_once_with(
        url="jdbc:example://host", dbtable="flags", truncate=True
    )
    writer_options().mode.assert_called_once_with("overwrite")
