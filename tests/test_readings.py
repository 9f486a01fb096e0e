"""Tests for record parsing and the two fault rules. The malformed values are synthetic."""

import re
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from plantwatch.functions.text import format_decimal, to_number, token_id
from plantwatch.operators import readings
from plantwatch.schemas import PACKET_SCHEMA
from tests.compare import to_sorted_rows
from tests.samples import (
    START,
    as_line,
    make_df,
    make_message,
    messages,
    add_row_numbers,
    polls,
    make_record,
)

# SNR, frequency response, ripples, taps 9 and 10, then the expected wiring and device fault flags.
RULE_CASES = [
    ("55.1", "1.5668", "0", "-21.6184", "-36.5416", 0, 0),
    ("11.1", "0.643", "0", "-31.9288", "-42.0112", 0, 1),
    ("36.9", "9.7118", "0", "-1.5529", "-1.6334", 1, 0),
    ("11.1", "2.0801", "1", "-20.0304", "-30.6432", 0, 1),
    ("32", "4", "2", "-10", "-15", 1, 0),
    ("31.99", "3.99", "2", "-10", "-15", 0, 1),
    ("31.999999999", "3.999999999", "2", "-10", "-15", 1, 0),
    ("32", "4", "3", "-10", "-15", 0, 0),
    ("32", "4", "2", "-10.01", "-15", 0, 0),
    ("32", "4", "2", "-10", "-15.01", 0, 0),
]


def test_fault_rules_use_inclusive_thresholds_and_float32_comparison(spark):
    records = [
        make_record(
            snr=snr,
            cm_icfr=icfr,
            ripples=ripples,
            pre_eq_tap_9=tap_9,
            pre_eq_tap_10=tap_10,
        )
        for snr, icfr, ripples, tap_9, tap_10, *_ in RULE_CASES
    ]
    readings_df = readings.poll_readings(polls(spark, *records))
    flags_df = readings_df.select("poll_no", "inhome_wiring_flag", "mer_flag")
    assert to_sorted_rows(flags_df) == add_row_numbers(case[-2:] for case in RULE_CASES)


def test_number_parsing_matches_grammar_on_random_text(spark):
    def parse_float(text):
        pattern = r"[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*"
        match = re.fullmatch(pattern, text)
        in_range = match and abs(float(match[1])) <= float(np.finfo(np.float32).max)
        return float(np.float32(match[1])) if in_range else None

    def parse_int(text):
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and abs(int(text)) < 2**31
            else None
        )

    rng = Random(3)
    tokens = [
        *"0123456789" * 2,
        *"+-..eE dfx,|\t\x00\xa0٣",
        "NaN",
        "Infinity",
        "inf",
        "99999",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(6000)}
    parsed_df = make_df(spark, "text string", zip(texts)).select(
        "text", to_number("text", "float"), to_number("text", "int")
    )
    assert to_sorted_rows(parsed_df) == [
        (text, parse_float(text), parse_int(text)) for text in sorted(texts)
    ]


def test_poll_time_requires_valid_timestamp_in_exact_format(spark):
    expected_times = {
        "29-FEB-24 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "01-dEc-99 00:00:00": datetime(2099, 12, 1),
        "29-FEB-23 10:00:00": None,
        "00-MAR-24 10:00:00": None,
        "01-MRZ-24 10:00:00": None,
        "1-MAR-24 10:00:00": None,
        "01-MAR-24 24:00:00": None,
        "01-MAR-24 10:00:60": None,
        "01-MAR-24 10:00:00\n": None,
        None: None,
    }
    parsed_df = readings.poll_readings(
        polls(spark, *[make_record(poll_time=text) for text in expected_times])
    )
    assert to_sorted_rows(parsed_df.select("poll_no", "poll_time")) == add_row_numbers(
        zip(expected_times.values())
    )


def test_rejected_line_reports_first_validation_error(spark):
    expected_errors = {
        None: (0, "empty_line", None),
        "": (0, "empty_line", None),
        as_line(make_record(modem="")[:23]): (23, "too_few_fields", None),
        as_line(make_record(modem="", snr="low")): (25, "no_equip_addr", None),
        as_line(make_record(snr="NaN", ripples="x")): (25, "bad_number", 9),
        as_line(make_record(ripples="1.0")): (25, "bad_number", 20),
    }
    lines = [*expected_errors, as_line(make_record()[:24]) + "\r"]
    parsed_df = readings.parse_lines(
        messages(spark, *add_row_numbers((START, line) for line in lines))
    )
    rejected_df = readings.get_rejected_records(parsed_df).select(
        "msg_offset", "field_count", "reason", "bad_position"
    )
    assert to_sorted_rows(rejected_df) == add_row_numbers(expected_errors.values())
    assert to_sorted_rows(readings.accepted(parsed_df).select("msg_offset")) == [
        (len(lines),)
    ]


def test_strict_parsing_fails_on_invalid_line(spark):
    valid = make_message(1, 0)
    invalid = make_message(2, 0, snr="low")
    assert (
        readings.require_valid(readings.parse_lines(messages(spark, valid))).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="invalid telemetry record"):
        readings.require_valid(
            readings.parse_lines(messages(spark, valid, invalid))
        ).collect()


def test_encoding_does_not_escape_special_characters(spark):
    fields = make_record(acct_nbr=None, service_tier=' a|"b",\nc ')
    assert to_sorted_rows(readings.encode_lines(polls(spark, fields))) == [
        (1, as_line(fields))
    ]


def test_packets_split_at_line_feeds_and_must_be_utf8(spark):
    packets_df = make_df(
        spark,
        PACKET_SCHEMA,
        [(1, START, "é\r\n\nb\r\r".encode()), (2, START, b"a\n\xff")],
    )
    assert to_sorted_rows(readings.decode_packet_lines(packets_df)) == [
        (1, 0, "é"),
        (1, 1, ""),
        (1, 2, "b\r"),
    ]
    assert to_sorted_rows(
        readings.get_undecodable_packets(packets_df).select("packet_id")
    ) == [(2,)]


def test_token_id_extracts_prefix_before_first_underscore(spark):
    tokens_df = make_df(
        spark, "token string", zip(["7_in_line_equalizer", "8", "_tap"])
    )
    assert to_sorted_rows(tokens_df.select(token_id("token"))) == [
        (None,),
        ("7",),
        ("8",),
    ]


def test_format_decimal_avoids_scientific_notation(spark):
    values_df = make_df(spark, "value float", zip([1.0, 0.1, 1.5e-5, 3e10]))
    texts = {
        text for (text,) in values_df.select(format_decimal("value", "float")).collect()
    }
    assert texts == {"1.0", "0.1", "0.000015", "30000000000.0"}
